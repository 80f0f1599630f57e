SELECT region, type_of_violence, count(*) AS tail_events, 1 + count(*) / sum(ln(deaths / 9.5)) AS alpha,
       count(*) * pow(99.5::DOUBLE / 9.5, 1 - alpha) AS expected_large,
       count(*) FILTER (deaths >= 100) AS observed_large
FROM history
WHERE deaths >= 10
GROUP BY region, type_of_violence
