WITH kept AS (
    SELECT region, date_trunc('month', day)::DATE AS month, date_diff('month', month, landed_at::DATE) AS lag,
           date_diff('month', month, (SELECT max(landed_at)::DATE FROM candidate_events)) AS age
    FROM first_releases WHERE lag BETWEEN 0 AND 12
), factors AS (
    SELECT region, step,
           coalesce(count(*) FILTER (age > step AND lag <= step + 1)
                    / nullif(count(*) FILTER (age > step AND lag <= step), 0), 1) AS factor
    FROM (SELECT *, unnest(range(12)) AS step FROM kept)
    GROUP BY region, step
)
SELECT region, month, reported,
       reported * coalesce((SELECT product(factor) FROM factors
                            WHERE factors.region IS NOT DISTINCT FROM months.region AND step >= age), 1) AS expected
FROM (SELECT region, month, age, count(*) AS reported FROM kept GROUP BY ALL) months
