SELECT region, count(*) AS events, sum(deaths)::BIGINT AS deaths_total,
       row_number() OVER (ORDER BY sum(deaths) DESC, region NULLS LAST) AS position
FROM all_rows
GROUP BY region
