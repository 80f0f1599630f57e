SELECT folder, batch, file_id, count(*) AS records, sum(deaths_b)::BIGINT AS deaths_b
FROM file_events
WHERE newest AND batch IS NOT NULL
GROUP BY ALL
