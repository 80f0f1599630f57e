SELECT conflict_name, year, threshold, min(landed_at) AS reached_at, arg_min(total, landed_at)::BIGINT AS deaths
FROM (SELECT *, unnest([25, 1000]) AS threshold
      FROM (SELECT *, sum(deaths) OVER (PARTITION BY conflict_name, year ORDER BY landed_at) AS total
            FROM first_releases WHERE conflict_name IS NOT NULL AND year IS NOT NULL))
WHERE total >= threshold
GROUP BY conflict_name, year, threshold
