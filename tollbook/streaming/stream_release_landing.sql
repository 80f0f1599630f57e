SELECT file_name, country, count(*) AS events, sum(deaths_a)::BIGINT AS deaths_a
FROM file_events
WHERE newest
GROUP BY file_name, country
