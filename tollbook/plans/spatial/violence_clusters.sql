WITH RECURSIVE cell_days AS (
    SELECT min(id) AS node, cell_row, cell_col, day, count(*) AS events, sum(deaths) AS deaths
    FROM history WHERE located AND day IS NOT NULL GROUP BY ALL
), links AS (
    SELECT here.node, near.node AS neighbour
    FROM (SELECT *, day + unnest([-3, -2, -1, 0, 1, 2, 3]) AS near_day FROM cell_days) here
    JOIN cell_days near ON near.day = here.near_day
        AND abs(near.cell_row - here.cell_row) <= 1 AND abs(near.cell_col - here.cell_col) IN (0, 1, 719)
), reach AS (
    -- Only a node that is the least among its neighbours can be the least of its cluster.
    SELECT node AS origin, node FROM links GROUP BY node HAVING node = min(neighbour)
    UNION SELECT origin, neighbour FROM reach JOIN links USING (node) WHERE neighbour > origin
)
SELECT cluster_id, sum(events)::BIGINT AS events, sum(deaths)::BIGINT AS deaths,
       count(DISTINCT (cell_row, cell_col)) AS cells, min(day) AS first_day, max(day) AS last_day
FROM cell_days JOIN (SELECT node, min(origin) AS cluster_id FROM reach GROUP BY node) USING (node)
GROUP BY cluster_id
