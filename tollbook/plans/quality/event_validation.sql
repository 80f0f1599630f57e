SELECT feed, id, batch,
       concat_ws(',',
                 if(country IS NULL OR year IS NULL OR conflict_name IS NULL, 'missing_key', NULL),
                 if(type_of_violence IN (1, 2, 3), NULL, 'bad_code'),
                 if(day IS NULL OR end_day IS NULL, 'bad_date', NULL),
                 if(end_day < day, 'date_order', NULL),
                 if(year <> year(day), 'wrong_year', NULL),
                 if(located, NULL, 'bad_position'),
                 if(deaths_a < 0 OR deaths_b < 0 OR deaths_civilians < 0 OR deaths_unknown < 0,
                    'negative_deaths', NULL)) AS faults
FROM all_rows
WHERE faults <> ''
