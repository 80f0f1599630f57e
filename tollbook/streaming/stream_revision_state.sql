SELECT id, api_version, revised_at, withdrawn, versions, country, year, conflict_name, type_of_violence,
       COLUMNS('^deaths_')
FROM latest_revisions JOIN (SELECT id, count(*) AS versions FROM revisions GROUP BY id) USING (id)
