WITH conflicts AS (
    SELECT zoom, floor(latitude / size)::INTEGER AS cell_row,
           floor(if(longitude = 180, -180, longitude) / size)::INTEGER AS cell_col,
           conflict_name, count(*) AS conflict_events, sum(deaths) AS conflict_deaths
    FROM (SELECT latitude, longitude, conflict_name, deaths,
                 unnest([0, 1, 2, 3, 4]) AS zoom, unnest([16, 4, 1, 0.25, 0.0625]::DOUBLE[]) AS size
          FROM all_rows WHERE located)
    GROUP BY ALL
)
SELECT zoom, cell_row, cell_col, sum(conflict_events)::BIGINT AS events, sum(conflict_deaths)::BIGINT AS deaths,
       any_value(conflict_name ORDER BY conflict_deaths DESC, conflict_name) AS top_conflict
FROM conflicts
GROUP BY ALL
