SELECT country, year, count(old) AS events_before, count(new) AS events_after,
       coalesce(sum(old), 0)::BIGINT AS deaths_before, coalesce(sum(new), 0)::BIGINT AS deaths_after
FROM (SELECT country, year, deaths AS old, NULL AS new FROM history
      UNION ALL SELECT country, year, NULL, deaths FROM revised_history)
GROUP BY country, year
HAVING events_before <> events_after OR deaths_before <> deaths_after
