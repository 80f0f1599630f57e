SELECT year, row_number() OVER (PARTITION BY year ORDER BY deaths DESC, conflict_name)::INTEGER AS position,
       conflict_name, events, deaths,
       if(sum(deaths) OVER same_year > 0, deaths / sum(deaths) OVER same_year, NULL) AS year_share
FROM (SELECT year, conflict_name, count(*) AS events, sum(deaths)::BIGINT AS deaths
      FROM all_rows WHERE year IS NOT NULL AND conflict_name IS NOT NULL GROUP BY ALL)
WINDOW same_year AS (PARTITION BY year)
QUALIFY position <= 10
