WITH probes AS (
    SELECT DISTINCT ON (pull_id) pull_id,
           TRY_CAST(regexp_extract((document -> 'TotalCount')::VARCHAR, '^\d+$') AS BIGINT) AS total_count
    FROM assessed_responses WHERE reason IS NULL AND page_size = 1
    ORDER BY fetched_at DESC, response_id DESC
), good_pages AS (
    SELECT DISTINCT ON (pull_id, page) pull_id, page, records
    FROM assessed_responses WHERE reason IS NULL AND page_size > 1
    ORDER BY fetched_at DESC, response_id DESC
), pulls AS (
    SELECT pull_id, total_count,
           ceil(total_count / coalesce(max(page_size) FILTER (page_size > 1), 10000))::BIGINT AS pages_expected
    FROM api_responses LEFT JOIN probes USING (pull_id)
    GROUP BY pull_id, total_count
), gaps AS (
    SELECT pull_id, count(*) AS absent, min(page) AS first_missing
    FROM (SELECT pull_id, unnest(range(pages_expected)) AS page FROM pulls)
    ANTI JOIN good_pages USING (pull_id, page)
    GROUP BY pull_id
), fetched AS (
    SELECT pull_id, sum(records)::BIGINT AS held FROM good_pages GROUP BY pull_id
)
SELECT pull_id, total_count, pages_expected,
       if(total_count IS NULL, NULL, coalesce(absent, 0)) AS pages_missing, first_missing,
       coalesce(held, 0) AS records, coalesce(pages_missing = 0 AND records = total_count, false) AS complete
FROM pulls LEFT JOIN gaps USING (pull_id) LEFT JOIN fetched USING (pull_id)
