WITH coded AS (
    SELECT *, to_json((country, year, conflict_name, type_of_violence,
                       deaths_a, deaths_b, deaths_civilians, deaths_unknown))::VARCHAR AS coding
    FROM releases
), monthly AS (
    SELECT DISTINCT ON (id) * FROM coded WHERE regexp_full_match(batch, '22_([1-9]|1[0-2])')
    ORDER BY landed_at DESC, batch DESC
), yearly AS (
    SELECT * FROM coded WHERE batch = '22_full'
)
SELECT id, CASE WHEN yearly.batch IS NULL THEN 'only_monthly' WHEN monthly.batch IS NULL THEN 'only_full'
                ELSE 'changed' END AS difference,
       monthly.deaths AS deaths_monthly, yearly.deaths AS deaths_full
FROM monthly FULL JOIN yearly USING (id)
WHERE monthly.coding IS DISTINCT FROM yearly.coding
