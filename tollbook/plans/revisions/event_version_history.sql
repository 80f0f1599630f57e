WITH states AS (
    SELECT id, '22.1' AS api_version, NULL::TIMESTAMP AS valid_from, false AS withdrawn,
           COLUMNS('^(type_of_violence|deaths_.*)$')
    FROM history
    UNION ALL
    SELECT id, api_version, revised_at, withdrawn, if(withdrawn, NULL, COLUMNS('^(type_of_violence|deaths_.*)$'))
    FROM revisions
), changes AS (
    SELECT * EXCLUDE (coding)
    FROM (SELECT *, [withdrawn::BIGINT, type_of_violence, deaths_a, deaths_b, deaths_civilians,
                     deaths_unknown]::VARCHAR AS coding
          FROM states)
    QUALIFY coding IS DISTINCT FROM lag(coding) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST, api_version)
)
SELECT id, row_number() OVER in_order::INTEGER AS seq, api_version, valid_from,
       lead(valid_from) OVER in_order AS valid_to, * EXCLUDE (id, api_version, valid_from)
FROM changes
WINDOW in_order AS (PARTITION BY id ORDER BY valid_from NULLS FIRST, api_version)
