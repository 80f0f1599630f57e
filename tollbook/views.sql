-- The views that the jobs' SQL definitions share.
WITH
-- Provisional rows in the historical types.
typed_candidates AS (
    SELECT * REPLACE (
               CASE WHEN regexp_full_match(trim(year), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    THEN TRY_CAST(trunc(TRY_CAST(year AS DECIMAL(38, 18))) AS BIGINT) END AS year,
               active_year <> 0 AS active_year,
               TRY_CAST(trunc(type_of_violence) AS BIGINT) AS type_of_violence,
               TRY_CAST(trunc(deaths_a) AS BIGINT) AS deaths_a),
           NULL::VARCHAR AS source_original
    FROM candidate_events
),

-- The rows of the three event feeds, with the values that most jobs derive from them.
described_rows AS (
    SELECT *,
           coalesce(deaths_a, 0) + coalesce(deaths_b, 0)
               + coalesce(deaths_civilians, 0) + coalesce(deaths_unknown, 0) AS deaths,
           CASE type_of_violence WHEN 1 THEN 'state-based' WHEN 2 THEN 'non-state' WHEN 3 THEN 'one-sided'
                ELSE type_of_violence::VARCHAR END AS violence,
           TRY_CAST(regexp_extract(date_start, '^\d{4}-\d\d-\d\d') AS DATE) AS day,
           TRY_CAST(regexp_extract(date_end, '^\d{4}-\d\d-\d\d') AS DATE) AS end_day,
           coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180
                    AND NOT (latitude = 0 AND longitude = 0), false) AS located,
           TRY_CAST(floor(2 * latitude) AS INTEGER) AS cell_row,
           TRY_CAST(floor(2 * if(longitude = 180, -180, longitude)) AS INTEGER) AS cell_col
    FROM (SELECT 'historical' AS feed, * FROM historical_events
          UNION ALL BY NAME SELECT 'candidate' AS feed, * FROM typed_candidates
          UNION ALL BY NAME SELECT 'revised' AS feed, * FROM revised_events)
),
all_rows AS (SELECT * FROM described_rows WHERE feed <> 'revised'),
history AS (SELECT DISTINCT * FROM described_rows WHERE feed = 'historical'),
releases AS (SELECT DISTINCT * FROM described_rows WHERE feed = 'candidate'),
revisions AS (SELECT DISTINCT * FROM described_rows WHERE feed = 'revised'),
first_releases AS (SELECT DISTINCT ON (id) * FROM releases ORDER BY landed_at, batch),
latest_releases AS (SELECT DISTINCT ON (id) * FROM releases ORDER BY landed_at DESC, batch DESC),
latest_revisions AS (SELECT DISTINCT ON (id) * FROM revisions ORDER BY revised_at DESC, api_version DESC),
single_events AS (
    SELECT * FROM history UNION ALL SELECT * FROM latest_releases WHERE id NOT IN (SELECT id FROM history)
),
revised_history AS (
    SELECT * FROM history WHERE id NOT IN (SELECT id FROM revisions)
    UNION ALL SELECT * FROM latest_revisions WHERE NOT withdrawn
),

-- The two sides of each row as armed actors.
sides AS (
    SELECT *,
           nullif(nullif(lower(trim(regexp_replace(side_a, ' +', ' ', 'g'), ' ')), ''), 'civilians') AS actor_a,
           nullif(nullif(lower(trim(regexp_replace(side_b, ' +', ' ', 'g'), ' ')), ''), 'civilians') AS actor_b
    FROM all_rows
),

report AS (
    SELECT country, year, conflict_name, violence,
           sum(deaths_unknown)::BIGINT AS deaths_unknown, sum(deaths_civilians)::BIGINT AS deaths_civilians,
           sum(deaths_a)::BIGINT AS deaths_a, sum(deaths_b)::BIGINT AS deaths_b
    FROM all_rows GROUP BY country, year, conflict_name, violence
),

-- Responses with the reason why they are bad, and the records of the good ones.
assessed_responses AS (
    SELECT *, CASE WHEN http_status IS NULL THEN 'no_answer'
                   WHEN http_status <> 200 THEN 'http_error'
                   WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
                   WHEN json_type(document, '$.Result') IS DISTINCT FROM 'ARRAY' THEN 'no_result' END AS reason,
           json_array_length(document, '$.Result')::BIGINT AS records
    FROM (SELECT *, TRY_CAST(body AS JSON) AS document FROM api_responses)
),
json_records AS (
    SELECT response_id, pull_id, api_version, page, unnest(json_extract(document, '$.Result[*]')) AS record,
           unnest(range(records)) AS place
    FROM assessed_responses WHERE reason IS NULL
),
landed_pages AS (
    SELECT DISTINCT ON (pull_id, page) * FROM assessed_responses
    WHERE reason IS NULL AND api_version = '22.1' AND page_size > 1
    ORDER BY fetched_at DESC, response_id DESC
),

-- CSV files cut into lines, where line 1 is the header, and then into fields.
csv_lines AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
    FROM (SELECT file_id,
                 [regexp_replace(line, '\r?\n$', '')
                  FOR line IN regexp_extract_all(
                      regexp_replace(content, '^\x{FEFF}', ''),
                      '("([^"]|"")*"?)?[^,\n]*(,("([^"]|"")*"?)?[^,\n]*)*\n?')
                  IF NOT regexp_full_match(line, '(\r?\n)?')] AS lines
          FROM release_files)
),
csv_fields AS (
    SELECT file_id, line_number, regexp_full_match(raw[-1], '"([^"]|"")*') AS unclosed,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) FOR field IN raw] AS fields
    FROM (SELECT *, regexp_extract_all(',' || line, ',(("([^"]|"")*"?)?[^,]*)', 1) AS raw FROM csv_lines)
),
csv_records AS (
    SELECT file_id, line.line_number, head.fields AS header, line.fields,
           line.unclosed OR len(line.fields) > len(head.fields) AS malformed,
           [if(field IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'NaN',
                         '-NaN', 'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'), NULL, field)
            FOR field IN line.fields] AS cells
    FROM csv_fields head JOIN csv_fields line USING (file_id)
    WHERE head.line_number = 1 AND line.line_number > 1
),
labelled_files AS (
    SELECT * EXCLUDE (content),
           row_number() OVER (PARTITION BY folder, file_name ORDER BY fetched_at DESC, file_id DESC) = 1 AS newest,
           regexp_extract(file_name, '^events_v(\d+)_', 1) AS release_year,
           CASE WHEN regexp_full_match(file_name, 'events_v\d+_0_\d+\.csv')
                THEN release_year || regexp_extract(file_name, '(_\d+)\.csv', 1)
                WHEN release_year <> '' AND file_name = format('events_v{0}_01_{0}_12.csv', release_year)
                THEN release_year || '_full' END AS batch
    FROM release_files
),

-- The records of both raw feeds as text, and then typed.
raw_records AS (
    SELECT * EXCLUDE (record), unnest(json_transform(record, '{
        "id": "TEXT", "year": "TEXT", "active_year": "TEXT", "type_of_violence": "TEXT",
        "conflict_name": "TEXT", "side_a": "TEXT", "side_b": "TEXT", "number_of_sources": "TEXT",
        "source_headline": "TEXT", "source_original": "TEXT", "where_coordinates": "TEXT",
        "latitude": "TEXT", "longitude": "TEXT", "country": "TEXT", "region": "TEXT",
        "date_start": "TEXT", "date_end": "TEXT", "deaths_a": "TEXT", "deaths_b": "TEXT",
        "deaths_civilians": "TEXT", "deaths_unknown": "TEXT", "code_status": "TEXT"}'))
    FROM (SELECT * FROM json_records
          UNION ALL BY NAME
          SELECT file_id, line_number AS place,
                 to_json(map(list_distinct(names),
                             [cells[list_position(names, name)] FOR name IN list_distinct(names)])) AS record
          FROM (SELECT *, [lower(name) FOR name IN header] AS names FROM csv_records WHERE NOT malformed))
),
converted_records AS (
    SELECT * EXCLUDE (id, year, type_of_violence, number_of_sources, deaths_a, deaths_b, deaths_civilians,
                      deaths_unknown, latitude, longitude, active_year),
           TRY_CAST(trunc(TRY_CAST(regexp_extract(
               COLUMNS('^(id|year|type_of_violence|number_of_sources|deaths_.*)$'),
               '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DECIMAL(38, 18))) AS BIGINT),
           TRY_CAST(regexp_extract(COLUMNS('^(latitude|longitude)$'),
               '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE),
           CASE lower(trim(active_year)) WHEN 'true' THEN true WHEN 'false' THEN false
                ELSE TRY_CAST(active_year AS DECIMAL(38, 18)) <> 0 END AS active_year
    FROM raw_records
),
typed_records AS (
    SELECT *, coalesce(deaths_a, 0) + coalesce(deaths_b, 0)
              + coalesce(deaths_civilians, 0) + coalesce(deaths_unknown, 0) AS deaths
    FROM converted_records
),
page_events AS (SELECT * EXCLUDE (file_id, code_status) FROM typed_records WHERE response_id IS NOT NULL),
file_events AS (
    SELECT * EXCLUDE (response_id, pull_id, api_version, page, fetched_at, release_year)
    FROM typed_records JOIN labelled_files USING (file_id)
),
historical_lake AS (SELECT * FROM page_events WHERE response_id IN (SELECT response_id FROM landed_pages)),
candidate_lake AS (SELECT * FROM file_events WHERE newest AND batch IN ('22_full', '23_1', '23_2'))
