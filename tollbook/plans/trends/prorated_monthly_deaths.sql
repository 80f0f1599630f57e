SELECT country, date_trunc('month', day + passed::INTEGER)::DATE AS month,
       count(DISTINCT id) AS events, sum(deaths / days) AS deaths
FROM (SELECT *, unnest(range(days)) AS passed
      FROM (SELECT id, country, day, deaths, if(end_day >= day, end_day - day + 1, 1) AS days
            FROM history WHERE deaths > 0 AND day IS NOT NULL))
GROUP BY country, month
