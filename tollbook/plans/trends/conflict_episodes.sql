WITH spans AS (
    SELECT id, conflict_name, day, if(end_day >= day, end_day, day) AS last_day, deaths
    FROM history WHERE day IS NOT NULL AND conflict_name IS NOT NULL
), marked AS (
    SELECT *, coalesce(day - max(last_day) OVER (PARTITION BY conflict_name ORDER BY day, id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 30, true) AS opens
    FROM spans
), episodes AS (
    SELECT conflict_name, episode, min(day) AS first_day, max(last_day) AS last_day,
           count(*) AS events, sum(deaths)::BIGINT AS deaths
    FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY conflict_name ORDER BY day, id)::INTEGER AS episode
          FROM marked)
    GROUP BY conflict_name, episode
)
SELECT *, (first_day - lag(last_day) OVER (PARTITION BY conflict_name ORDER BY episode))::INTEGER AS gap_days
FROM episodes
