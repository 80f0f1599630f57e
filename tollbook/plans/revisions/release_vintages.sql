SELECT vintage, country, year, count(*) AS events, sum(deaths)::BIGINT AS deaths
FROM (SELECT DISTINCT ON (vintage, id) vintage, country, year, deaths
      FROM (SELECT DISTINCT date_trunc('month', landed_at)::DATE AS vintage FROM releases)
      JOIN releases ON landed_at < vintage + INTERVAL 1 MONTH
      ORDER BY landed_at DESC, batch DESC)
GROUP BY ALL
