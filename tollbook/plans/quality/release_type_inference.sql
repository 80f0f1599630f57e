SELECT file_id, position::INTEGER AS position, column_name, count(*) - count(value) AS missing,
       CASE WHEN count(value) = 0 THEN 'double'
            WHEN missing = 0
                 AND bool_and(regexp_full_match(value, '[+-]?\d+') AND TRY_CAST(value AS BIGINT) IS NOT NULL)
            THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
            WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type
FROM (SELECT file_id, generate_subscripts(header, 1) AS position, unnest(header) AS column_name,
             trim(unnest(cells), ' ') AS value
      FROM csv_records WHERE NOT malformed)
GROUP BY file_id, position, column_name
