SELECT country, year, conflict_name,
       CASE type_of_violence WHEN 1 THEN 'state-based' WHEN 2 THEN 'non-state' WHEN 3 THEN 'one-sided'
            ELSE type_of_violence::VARCHAR END AS violence,
       sum(deaths_unknown)::BIGINT AS deaths_unknown, sum(deaths_civilians)::BIGINT AS deaths_civilians,
       sum(deaths_a)::BIGINT AS deaths_a, sum(deaths_b)::BIGINT AS deaths_b
FROM (SELECT * FROM historical_lake UNION ALL BY NAME SELECT * FROM candidate_lake)
GROUP BY country, year, conflict_name, violence
