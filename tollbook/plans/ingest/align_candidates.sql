SELECT id, year, active_year, type_of_violence, conflict_name, side_a, side_b, number_of_sources,
       source_headline, source_original, where_coordinates, latitude, longitude, country, region,
       date_start, date_end, deaths_a, deaths_b, deaths_civilians, deaths_unknown, batch
FROM (SELECT *, NULL::VARCHAR AS source_original FROM candidate_events)
