SELECT country, row_number() OVER (PARTITION BY country ORDER BY deaths DESC, id)::INTEGER AS position,
       id, deaths, conflict_name, where_coordinates, date_start
FROM single_events
WHERE country IS NOT NULL
QUALIFY position <= 10
