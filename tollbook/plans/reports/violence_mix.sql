SELECT region, year,
       sum(if(type_of_violence = 1, deaths, 0))::BIGINT AS state_based,
       sum(if(type_of_violence = 2, deaths, 0))::BIGINT AS non_state,
       sum(if(type_of_violence = 3, deaths, 0))::BIGINT AS one_sided,
       sum(if(type_of_violence IN (1, 2, 3), 0, deaths))::BIGINT AS other_types,
       if(sum(deaths) > 0, sum(coalesce(deaths_civilians, 0)) / sum(deaths), NULL) AS civilian_share
FROM all_rows
GROUP BY region, year
