WITH usual AS (
    SELECT DISTINCT ON (country) country, region AS usual_region
    FROM (SELECT country, region, count(*) AS events FROM history WHERE region IS NOT NULL GROUP BY ALL)
    ORDER BY events DESC, region
)
SELECT id, country, region, usual_region
FROM history LEFT JOIN usual USING (country)
WHERE region IS NULL OR region <> usual_region
