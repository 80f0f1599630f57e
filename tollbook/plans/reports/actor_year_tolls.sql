SELECT actor, year, count(*) AS involvements, sum(coalesce(own, 0))::BIGINT AS own_deaths,
       sum(coalesce(opposing, 0))::BIGINT AS opponent_deaths,
       sum(coalesce(deaths_civilians, 0))::BIGINT AS civilian_deaths
FROM (SELECT actor_a AS actor, year, deaths_a AS own, deaths_b AS opposing, deaths_civilians FROM sides
      UNION ALL SELECT actor_b, year, deaths_b, deaths_a, deaths_civilians FROM sides)
WHERE actor IS NOT NULL
GROUP BY actor, year
