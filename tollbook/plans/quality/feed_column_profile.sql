WITH as_text AS (
    SELECT COLUMNS(*)::VARCHAR
    FROM (SELECT feed, id, year, active_year, type_of_violence, conflict_name, side_a, side_b, number_of_sources,
                 source_original, where_coordinates, if(latitude = 0, 0, latitude) AS latitude,
                 if(longitude = 0, 0, longitude) AS longitude, country, region, date_start, date_end,
                 COLUMNS('^deaths_')
          FROM (VALUES ('historical'), ('candidate')) feeds (feed) LEFT JOIN all_rows USING (feed))
)
SELECT feed, column_name, count(id) AS records, count(id) - count(value) AS null_values,
       count(*) FILTER (trim(value, ' ') = '') AS blank_values, count(DISTINCT value) AS distinct_values
FROM as_text UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (feed, id))))
GROUP BY feed, column_name
