WITH worst AS (
    SELECT DISTINCT ON (conflict_name) conflict_name, year AS worst_year
    FROM (SELECT conflict_name, year, sum(deaths) AS deaths FROM all_rows WHERE year IS NOT NULL GROUP BY ALL)
    ORDER BY deaths DESC, year
)
SELECT conflict_name, count(*) AS events, sum(deaths)::BIGINT AS deaths,
       min(day) AS first_day, max(day) AS last_day,
       coalesce(string_agg(DISTINCT country, '|' ORDER BY country), '') AS countries,
       count(DISTINCT year) FILTER (active_year) AS active_years, worst_year
FROM all_rows LEFT JOIN worst USING (conflict_name)
WHERE conflict_name IS NOT NULL
GROUP BY conflict_name, worst_year
