SELECT region, n AS events, total::BIGINT AS deaths, median(toll::DOUBLE) AS median_deaths,
       min(place) FILTER (2 * so_far >= total) AS events_for_half,
       sum(so_far - place * toll) / (n * total) AS gini
FROM (SELECT region, deaths AS toll, row_number() OVER largest_first AS place,
             sum(deaths) OVER largest_first AS so_far,
             count(*) OVER (PARTITION BY region) AS n, sum(deaths) OVER (PARTITION BY region) AS total
      FROM all_rows WHERE deaths > 0
      WINDOW largest_first AS (PARTITION BY region ORDER BY deaths DESC ROWS UNBOUNDED PRECEDING))
GROUP BY region, n, total
