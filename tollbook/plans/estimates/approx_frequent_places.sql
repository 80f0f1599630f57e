SELECT country, where_coordinates, count(*) AS events
FROM all_rows
WHERE country IS NOT NULL AND where_coordinates IS NOT NULL
GROUP BY country, where_coordinates
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
