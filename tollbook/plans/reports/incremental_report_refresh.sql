SELECT country, year, conflict_name, violence, count(*) AS events,
       sum(deaths_unknown)::BIGINT AS deaths_unknown, sum(deaths_civilians)::BIGINT AS deaths_civilians,
       sum(deaths_a)::BIGINT AS deaths_a, sum(deaths_b)::BIGINT AS deaths_b
FROM all_rows
WHERE NOT (feed = 'candidate' AND regexp_full_match(batch, '22_([1-9]|1[0-2])'))
GROUP BY country, year, conflict_name, violence
