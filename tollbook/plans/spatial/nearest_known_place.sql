WITH placed AS (
    SELECT id, radians(latitude) AS north, radians(longitude) AS east FROM latest_releases WHERE located
), known AS (
    SELECT DISTINCT where_coordinates, radians(latitude) AS north, radians(longitude) AS east
    FROM history WHERE located AND where_coordinates IS NOT NULL
), in_range AS (
    SELECT id, where_coordinates,
           2 * 6371 * asin(least(1, sqrt(pow(sin((known.north - placed.north) / 2), 2)
               + cos(known.north) * cos(placed.north) * pow(sin((known.east - placed.east) / 2), 2)))) AS km
    FROM placed JOIN known ON known.north BETWEEN placed.north - 0.01 AND placed.north + 0.01
    WHERE km <= 50
    QUALIFY km <= min(km) OVER (PARTITION BY id) + 1e-6
)
SELECT id, min(where_coordinates) AS place_name, min(km) AS distance_km
FROM placed LEFT JOIN in_range USING (id)
GROUP BY id
