WITH page_copies AS (
    SELECT response_id, row_number() OVER (batch ORDER BY fetched_at, response_id) AS copy, count(*) OVER batch AS copies
    FROM assessed_responses WHERE reason IS NULL AND page_size > 1
    WINDOW batch AS (PARTITION BY api_version, pull_id, page)
), file_copies AS (
    SELECT file_id, row_number() OVER (batch ORDER BY fetched_at, file_id) AS copy, count(*) OVER batch AS copies
    FROM release_files
    WINDOW batch AS (PARTITION BY folder, file_name)
), delivered AS (
    SELECT 'historical' AS feed, api_version AS origin, copy, copies, deaths
    FROM page_events JOIN page_copies USING (response_id)
    UNION ALL SELECT 'candidate', file_name, copy, copies, deaths FROM file_events JOIN file_copies USING (file_id)
)
SELECT stage, feed, origin, count(*) AS records, sum(deaths)::BIGINT AS deaths
FROM (SELECT *, unnest([1, 2, 3]) AS stage FROM delivered)
WHERE copy = if(stage = 1, 1, copies) AND (stage < 3 OR feed = 'candidate' OR origin = '22.1')
GROUP BY stage, feed, origin
