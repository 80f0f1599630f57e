WITH cells AS (
    SELECT batch, 'year' AS column_name, year IS NULL AS absent,
           TRY_CAST(regexp_extract(trim(year), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS number
    FROM candidate_events
    UNION ALL SELECT batch, 'type_of_violence', type_of_violence IS NULL, type_of_violence FROM candidate_events
    UNION ALL SELECT batch, 'deaths_a', deaths_a IS NULL, deaths_a FROM candidate_events
)
SELECT batch, column_name, count(*) FILTER (absent) AS was_null,
       count(*) FILTER (NOT absent AND whole IS NULL) AS lost,
       count(*) FILTER (whole <> number) AS truncated, count(*) FILTER (whole = number) AS kept
FROM (SELECT *, TRY_CAST(trunc(number) AS BIGINT) AS whole FROM cells)
GROUP BY batch, column_name
