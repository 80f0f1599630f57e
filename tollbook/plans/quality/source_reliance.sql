WITH named AS (
    SELECT country, deaths, number_of_sources, count(*) OVER (PARTITION BY country) AS country_events,
           list_distinct([nullif(lower(trim(regexp_replace(piece, ' +', ' ', 'g'), ' ')), '')
                          FOR piece IN string_split(source_original, ';')]) AS sources
    FROM history
)
SELECT country, source_name, count(*) AS events, sum(deaths)::BIGINT AS deaths,
       count(*) FILTER (number_of_sources = 1) AS single_report_events, count(*) / country_events AS country_share
FROM (SELECT *, unnest(if(len(sources) > 0, sources, [NULL])) AS source_name FROM named)
GROUP BY country, source_name, country_events
