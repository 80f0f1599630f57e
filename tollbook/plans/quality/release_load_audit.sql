SELECT file_id, count(*) FILTER (NOT record.malformed) AS records,
       count(*) FILTER (NOT record.malformed AND len(fields) < len(header)) AS short_records,
       records - count(DISTINCT fields) FILTER (NOT record.malformed) AS repeats,
       count(*) FILTER (record.malformed) AS malformed, NOT newest AS superseded
FROM labelled_files LEFT JOIN csv_records record USING (file_id)
GROUP BY file_id, newest
