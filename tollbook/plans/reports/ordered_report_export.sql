SELECT row_number() OVER (ORDER BY year DESC NULLS LAST, country NULLS LAST, conflict_name NULLS LAST,
                                   violence NULLS LAST) AS position, *
FROM report
