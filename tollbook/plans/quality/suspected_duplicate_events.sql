SELECT id, min(id) OVER incident AS first_id, count(*) OVER incident AS group_size
FROM (SELECT *, lower(trim(regexp_replace(conflict_name, ' +', ' ', 'g'), ' ')) AS folded_conflict,
             lower(trim(regexp_replace(where_coordinates, ' +', ' ', 'g'), ' ')) AS folded_place
      FROM history)
WHERE day IS NOT NULL AND folded_conflict <> '' AND folded_place <> ''
WINDOW incident AS (
    PARTITION BY day, folded_conflict, folded_place, deaths_a, deaths_b, deaths_civilians, deaths_unknown)
QUALIFY group_size > 1
