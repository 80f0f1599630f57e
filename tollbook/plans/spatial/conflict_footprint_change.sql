WITH footprints AS (
    SELECT conflict_name, year, list(DISTINCT cell_row * 1000 + cell_col) AS footprint
    FROM history WHERE located AND year IS NOT NULL AND conflict_name IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT now.conflict_name, now.year, now.footprint,
           coalesce(flatten(list(past.footprint)), []) AS ever,
           coalesce(flatten(list(past.footprint) FILTER (past.year = now.year - 1)), []) AS last_year
    FROM footprints now LEFT JOIN footprints past ON past.conflict_name = now.conflict_name AND past.year < now.year
    GROUP BY ALL
)
SELECT conflict_name, year, len(footprint) AS cells, cells - len(list_intersect(footprint, ever)) AS new_cells,
       len(list_intersect(footprint, last_year)) AS kept_cells, len(last_year) - kept_cells AS left_cells
FROM compared
