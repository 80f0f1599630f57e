WITH cells AS (
    SELECT cell_row, cell_col, date_trunc('month', day)::DATE AS month, count(*) AS events,
           sum(deaths)::BIGINT AS deaths
    FROM history WHERE located AND day IS NOT NULL GROUP BY ALL
)
SELECT cell.*,
       sum(if(near.cell_row = cell.cell_row AND near.cell_col = cell.cell_col, near.deaths, 0))::BIGINT
           AS deaths_before,
       sum(if(near.cell_row <> cell.cell_row OR near.cell_col <> cell.cell_col, near.deaths, 0))::BIGINT
           AS deaths_around_before
FROM cells cell
LEFT JOIN cells near ON near.month = (cell.month - INTERVAL 1 MONTH)::DATE
    AND abs(near.cell_row - cell.cell_row) <= 1 AND abs(near.cell_col - cell.cell_col) IN (0, 1, 719)
GROUP BY ALL
