WITH usual AS (
    SELECT DISTINCT ON (country, where_coordinates)
           country, where_coordinates, latitude AS usual_latitude, longitude AS usual_longitude
    FROM (SELECT country, where_coordinates, latitude, longitude, count(*) AS events
          FROM history WHERE located GROUP BY ALL)
    ORDER BY events DESC, latitude, longitude
)
SELECT id, usual_latitude, usual_longitude,
       2 * 6371 * asin(least(1, sqrt(abs(pow(sin(radians(latitude - usual_latitude) / 2), 2)
           + cos(radians(latitude)) * cos(radians(usual_latitude))
           * pow(sin(radians(longitude - usual_longitude) / 2), 2))))) AS distance_km
FROM history JOIN usual USING (country, where_coordinates)
WHERE located AND distance_km > 100
