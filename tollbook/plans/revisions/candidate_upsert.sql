SELECT id, batch, landed_at, first_landed_at, releases, code_status, country, year, conflict_name,
       type_of_violence, COLUMNS('^deaths_')
FROM latest_releases
JOIN (SELECT id, min(landed_at) AS first_landed_at, count(*) AS releases FROM releases GROUP BY id) USING (id)
