SELECT pull_id, page, response_id, records, if(fetched_at < TIMESTAMP '2023-04-01', 1, 2) AS landed_by
FROM landed_pages
