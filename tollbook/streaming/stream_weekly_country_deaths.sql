SELECT country, date_trunc('week', day)::DATE AS week_start, count(*) AS events, sum(deaths)::BIGINT AS deaths
FROM latest_releases
WHERE day IS NOT NULL
GROUP BY country, week_start
