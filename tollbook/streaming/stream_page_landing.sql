SELECT pull_id, year, count(*) AS events, sum(deaths_civilians)::BIGINT AS deaths_civilians
FROM historical_lake
GROUP BY pull_id, year
