WITH fronts AS (
    SELECT * FROM (
        SELECT feed, id, landed_at,
               lower(trim(regexp_replace(COLUMNS('^(conflict_name|country)$'), ' +', ' ', 'g'), ' '))
        FROM all_rows)
    WHERE conflict_name <> '' AND country <> ''
), known AS (
    SELECT conflict_name, country FROM fronts WHERE feed = 'historical'
)
SELECT conflict_name, country, min(landed_at) AS first_landed_at, count(DISTINCT id) AS events,
       conflict_name NOT IN (SELECT conflict_name FROM known) AS new_conflict
FROM fronts ANTI JOIN known USING (conflict_name, country)
GROUP BY conflict_name, country
