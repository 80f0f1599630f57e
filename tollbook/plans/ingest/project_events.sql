SELECT year, active_year, type_of_violence, conflict_name, side_a, side_b, number_of_sources, source_original,
       where_coordinates, latitude, longitude, country, region, date_start, date_end, COLUMNS('^deaths_')
FROM all_rows
