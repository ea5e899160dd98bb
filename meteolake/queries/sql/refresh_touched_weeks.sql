WITH new_rows AS (
    SELECT * FROM {{history_with_provinces}}
), new_weeks AS (
    SELECT * FROM {{province_weekly}}
), old_rows AS (
    WITH station_inventory AS (FROM station_inventory WHERE landed_at < '2024-03-27 00:00:00+00'),
        daily_records AS (FROM daily_records WHERE landed_at < '2024-03-27 00:00:00+00'),
        monthly_records AS (FROM monthly_records WHERE landed_at < '2024-03-27 00:00:00+00')
    SELECT * FROM {{history_with_provinces}}
), old_weeks AS (
    WITH station_inventory AS (FROM station_inventory WHERE landed_at < '2024-03-27 00:00:00+00'),
        daily_records AS (FROM daily_records WHERE landed_at < '2024-03-27 00:00:00+00')
    SELECT provincia, anio, semana, lunes FROM {{province_weekly}}
), changed AS (
    SELECT new_rows.fecha, new_rows.until, unnest([new_rows.provincia, old_rows.provincia]) AS code
    FROM new_rows
    LEFT JOIN old_rows USING (dataset, base, fecha)
    WHERE new_rows.measures IS DISTINCT FROM old_rows.measures
        OR new_rows.provincia <> old_rows.provincia
), touched AS (
    SELECT DISTINCT code AS provincia, date_trunc('week', moment)::DATE AS lunes
    FROM (SELECT code, unnest(generate_series(fecha, until, INTERVAL 1 DAY)) AS moment FROM changed)
)
SELECT * EXCLUDE (is_new), is_new IS NULL AS removed
FROM (
    SELECT *
    FROM (SELECT *, true AS is_new FROM new_weeks)
    FULL JOIN old_weeks USING (provincia, anio, semana, lunes)
)
SEMI JOIN touched USING (provincia, lunes)
