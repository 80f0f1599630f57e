WITH daily AS (
    SELECT country, day, conflict_name, sum(deaths) AS deaths FROM all_rows GROUP BY ALL
)
SELECT today.country, today.day, (sum(deaths) FILTER (daily.day = today.day))::BIGINT AS deaths,
       (sum(deaths) FILTER (today.day - daily.day < 30))::BIGINT AS deaths_30d, sum(deaths)::BIGINT AS deaths_365d,
       count(DISTINCT conflict_name) FILTER (today.day - daily.day < 30) AS conflicts_30d
FROM (SELECT DISTINCT country, day FROM daily) today
JOIN daily ON daily.country = today.country AND daily.day BETWEEN today.day - 364 AND today.day
GROUP BY today.country, today.day
