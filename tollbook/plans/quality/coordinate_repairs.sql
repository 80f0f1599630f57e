WITH usual AS (
    SELECT DISTINCT ON (country, where_coordinates)
           country, where_coordinates, latitude AS usual_north, longitude AS usual_east
    FROM (SELECT country, where_coordinates, latitude, longitude, count(*) AS events
          FROM history WHERE located GROUP BY ALL)
    ORDER BY events DESC, latitude, longitude
), shifted AS (
    SELECT *, [latitude / 10, latitude * 10, latitude / 100, latitude * 100, latitude / 1000, latitude * 1000] AS norths,
           [longitude / 10, longitude * 10, longitude / 100, longitude * 100, longitude / 1000, longitude * 1000] AS easts
    FROM history JOIN usual USING (country, where_coordinates)
), trials AS (
    SELECT id, usual_north, usual_east, unnest(range(24)) AS turn,
           unnest(['none', 'latitude_sign', 'longitude_sign', 'both_signs', 'swapped'] || repeat(['latitude_point'], 6)
                  || repeat(['longitude_point'], 6) || repeat(['both_points'], 6) || ['usual_position']) AS repair,
           unnest([latitude, -latitude, latitude, -latitude, longitude]
                  || norths || repeat([latitude], 6) || norths || [usual_north]) AS north,
           unnest([longitude, longitude, -longitude, -longitude, latitude]
                  || repeat([longitude], 6) || easts || easts || [usual_east]) AS east
    FROM shifted
)
SELECT * FROM (
    SELECT DISTINCT ON (id) id, repair, north AS latitude, east AS longitude
    FROM trials
    WHERE abs(north) <= 90 AND abs(east) <= 180 AND NOT (north = 0 AND east = 0)
      AND pow(sin(radians(north - usual_north) / 2), 2)
          + cos(radians(north)) * cos(radians(usual_north)) * pow(sin(radians(east - usual_east) / 2), 2)
          <= pow(sin(100 / 6371 / 2), 2)
    ORDER BY turn)
WHERE repair <> 'none'
UNION ALL
SELECT id, 'unrepairable', NULL, NULL FROM history ANTI JOIN usual USING (country, where_coordinates) WHERE NOT located
