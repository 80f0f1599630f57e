SELECT unnest(['folder', 'table']) AS sink, year, count(*) AS report_rows, sum(COLUMNS('^deaths_'))::BIGINT
FROM report
GROUP BY year
