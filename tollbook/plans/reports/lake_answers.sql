WITH landed AS (
    SELECT true AS is_page, fetched_at, response_id AS download, place, id, year, region, conflict_name, deaths
    FROM historical_lake JOIN (SELECT response_id, fetched_at FROM api_responses) USING (response_id)
    UNION ALL
    SELECT false, fetched_at, file_id, place, id, year, region, conflict_name, deaths
    FROM file_events JOIN (SELECT file_id, fetched_at FROM release_files) USING (file_id)
    WHERE newest AND regexp_full_match(batch, '22_(full|[1-9]|1[0-2])|23_[12]')
), ranked AS (
    SELECT *, id IS NULL
              OR row_number() OVER (PARTITION BY id ORDER BY is_page DESC, fetched_at DESC, download DESC, place DESC) = 1
              AS wins
    FROM landed
)
SELECT question, if(question = 'year', year, NULL) AS year, if(question = 'region', region, NULL) AS region,
       if(question = 'conflict_name', conflict_name, NULL) AS conflict_name,
       count(*) AS records, sum(deaths)::BIGINT AS recorded_deaths,
       count(*) FILTER (wins) AS events, sum(if(wins, deaths, 0))::BIGINT AS deaths
FROM (SELECT *, unnest(['year', 'region', 'conflict_name']) AS question FROM ranked)
GROUP BY 1, 2, 3, 4
