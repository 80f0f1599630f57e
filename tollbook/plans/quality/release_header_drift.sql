WITH expected AS (
    SELECT file_id, lower(unnest(names)) AS column_name, unnest(names) AS usual,
           generate_subscripts(names, 1) AS usual_place
    FROM (SELECT file_id,
                 (SELECT list(column_name) FROM (DESCRIBE historical_events) WHERE column_name <> 'batch') AS names
          FROM release_files)
), found AS (
    SELECT DISTINCT ON (file_id, column_name) *, lower(spelled) AS column_name
    FROM (SELECT file_id, unnest(fields) AS spelled, generate_subscripts(fields, 1) AS place
          FROM csv_fields WHERE line_number = 1)
    ORDER BY place
), shared AS (
    SELECT * FROM expected JOIN found USING (file_id, column_name)
)
SELECT file_id, column_name, 'missing' AS issue FROM expected ANTI JOIN found USING (file_id, column_name)
UNION ALL SELECT file_id, column_name, 'extra' FROM found ANTI JOIN expected USING (file_id, column_name)
UNION ALL SELECT file_id, column_name, 'case' FROM shared WHERE spelled <> usual
UNION ALL SELECT file_id, column_name, 'moved' FROM shared
QUALIFY rank() OVER (PARTITION BY file_id ORDER BY place) <> rank() OVER (PARTITION BY file_id ORDER BY usual_place)
