WITH probes AS (
    SELECT DISTINCT ON (pull_id) pull_id,
           TRY_CAST(regexp_extract((document -> 'TotalCount')::VARCHAR, '^\d+$') AS BIGINT) AS total_count
    FROM assessed_responses WHERE reason IS NULL AND page_size = 1
    ORDER BY fetched_at DESC, response_id DESC
), wanted AS (
    SELECT pull_id, true AS expected,
           unnest(range(ceil(total_count / coalesce(max(page_size) FILTER (page_size > 1), 10000))::BIGINT)) AS page
    FROM api_responses JOIN probes USING (pull_id)
    GROUP BY pull_id, total_count
    UNION ALL SELECT pull_id, false, page FROM api_responses WHERE page_size > 1
), lacking AS (
    SELECT pull_id, page, bool_or(expected) AS expected, count(*) FILTER (NOT expected) AS failures
    FROM wanted
    ANTI JOIN (SELECT * FROM assessed_responses WHERE reason IS NULL AND page_size > 1) USING (pull_id, page)
    GROUP BY pull_id, page
)
SELECT pull_id, min(page) AS first_page, max(page) AS last_page, expected, failures
FROM (SELECT *, page - row_number() OVER (PARTITION BY pull_id, expected, failures ORDER BY page) AS run FROM lacking)
GROUP BY pull_id, expected, failures, run
