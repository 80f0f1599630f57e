WITH standing AS (
    SELECT *, count(*) OVER (PARTITION BY country) AS country_events,
           count(*) OVER (PARTITION BY conflict_name) AS conflict_events
    FROM (SELECT * FROM single_events WHERE id NOT IN (SELECT id FROM revisions)
          UNION ALL SELECT * FROM latest_revisions WHERE NOT withdrawn)
), respelled AS (
    SELECT * REPLACE (
        first(country) OVER (PARTITION BY lower(trim(regexp_replace(country, ' +', ' ', 'g'), ' '))
                             ORDER BY country_events DESC, country) AS country,
        first(conflict_name) OVER (PARTITION BY lower(trim(regexp_replace(conflict_name, ' +', ' ', 'g'), ' '))
                                   ORDER BY conflict_events DESC, conflict_name) AS conflict_name)
    FROM standing
)
SELECT country, year, conflict_name, violence, count(*) AS events,
       sum(deaths_unknown)::BIGINT AS deaths_unknown, sum(deaths_civilians)::BIGINT AS deaths_civilians,
       sum(deaths_a)::BIGINT AS deaths_a, sum(deaths_b)::BIGINT AS deaths_b
FROM respelled
GROUP BY country, year, conflict_name, violence
