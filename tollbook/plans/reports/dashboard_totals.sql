SELECT region, year, violence,
       grouping(region) = 1 AS all_regions, grouping(year) = 1 AS all_years, grouping(violence) = 1 AS all_types,
       count(*) AS events, count(DISTINCT conflict_name) AS conflicts, coalesce(sum(deaths), 0)::BIGINT AS deaths
FROM all_rows
GROUP BY CUBE (region, year, violence)
