SELECT response_id, pull_id, page, reason,
       EXISTS (SELECT 1 FROM assessed_responses later
               WHERE later.reason IS NULL AND later.pull_id = bad.pull_id AND later.page = bad.page
                 AND later.page_size = bad.page_size AND later.fetched_at > bad.fetched_at) AS recovered
FROM assessed_responses bad
WHERE reason IS NOT NULL
