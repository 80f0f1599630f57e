WITH copies AS (
    SELECT pull_id, page, first(response_id ORDER BY fetched_at, response_id) AS oldest,
           last(response_id ORDER BY fetched_at, response_id) AS newest
    FROM assessed_responses WHERE reason IS NULL AND page_size > 1
    GROUP BY pull_id, page HAVING count(*) > 1
), records AS (
    SELECT pull_id, page, id, response_id = newest AS is_new,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (response_id, api_version, pull_id, page))))::VARCHAR AS content
    FROM page_events JOIN copies USING (pull_id, page)
    WHERE response_id IN (oldest, newest)
)
SELECT pull_id, page, id,
       CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'dropped' ELSE 'changed' END AS change
FROM (SELECT pull_id, page, id, list(content ORDER BY content) FILTER (NOT is_new) AS old,
             list(content ORDER BY content) FILTER (is_new) AS new
      FROM records GROUP BY pull_id, page, id)
WHERE old IS DISTINCT FROM new
