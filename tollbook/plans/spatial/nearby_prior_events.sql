WITH placed AS (
    SELECT id, day, deaths, radians(latitude) AS north, radians(longitude) AS east
    FROM history WHERE located AND day IS NOT NULL
)
SELECT event.id, count(other.id) AS prior_events, coalesce(sum(other.deaths), 0)::BIGINT AS prior_deaths
FROM (SELECT *, day - unnest([1, 2, 3, 4, 5, 6, 7]) AS prior_day FROM placed) event
LEFT JOIN placed other ON other.day = event.prior_day
    AND 2 * 6371 * asin(least(1, sqrt(pow(sin((other.north - event.north) / 2), 2)
        + cos(other.north) * cos(event.north) * pow(sin((other.east - event.east) / 2), 2)))) <= 25
GROUP BY event.id
