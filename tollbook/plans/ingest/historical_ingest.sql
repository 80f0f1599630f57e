SELECT pull_id, '22.1_page-' || page AS batch,
       id, year, active_year, type_of_violence, conflict_name, side_a, side_b, number_of_sources,
       source_headline, source_original, where_coordinates, latitude, longitude, country, region,
       date_start, date_end, deaths_a, deaths_b, deaths_civilians, deaths_unknown
FROM historical_lake
