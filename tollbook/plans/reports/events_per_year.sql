SELECT year, count(*) AS events FROM all_rows GROUP BY year
