WITH in_span AS (
    SELECT country, year, deaths FROM all_rows WHERE country IS NOT NULL AND year BETWEEN 1989 AND 2023
), panel AS (
    SELECT country, year, count(deaths) AS events, coalesce(sum(deaths), 0)::BIGINT AS deaths
    FROM (SELECT country, unnest(range(1989, 2024)) AS year FROM (SELECT DISTINCT country FROM in_span))
    LEFT JOIN in_span USING (country, year)
    GROUP BY ALL
)
SELECT *, deaths - lag(deaths) OVER years AS deaths_change, sum(deaths) OVER years::BIGINT AS deaths_to_date
FROM panel
WINDOW years AS (PARTITION BY country ORDER BY year)
