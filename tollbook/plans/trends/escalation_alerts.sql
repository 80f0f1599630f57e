SELECT *, coalesce(sum(deaths) OVER (PARTITION BY conflict_name ORDER BY month
              RANGE BETWEEN INTERVAL 12 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING), 0)::BIGINT
          AS deaths_prior_year
FROM (SELECT conflict_name, date_trunc('month', day)::DATE AS month, sum(deaths)::BIGINT AS deaths
      FROM history WHERE day IS NOT NULL AND conflict_name IS NOT NULL GROUP BY ALL)
QUALIFY deaths >= 25 AND 4 * deaths > deaths_prior_year
