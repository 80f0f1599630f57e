SELECT column_name, spelling,
       first(spelling) OVER (PARTITION BY column_name, lower(trim(regexp_replace(spelling, ' +', ' ', 'g'), ' '))
                             ORDER BY records DESC, spelling) AS usual_spelling,
       records
FROM (SELECT column_name, spelling, count(*) AS records
      FROM all_rows UNPIVOT (spelling FOR column_name IN (country, conflict_name, side_a, side_b))
      GROUP BY ALL)
QUALIFY spelling <> usual_spelling
