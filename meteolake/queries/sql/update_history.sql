WITH first_run AS (
    WITH station_inventory AS (FROM station_inventory WHERE landed_at < '2024-03-01 00:00:00+00'),
        daily_records AS (
            FROM daily_records
            WHERE landed_at < '2024-03-01 00:00:00+00' AND file_year BETWEEN 1972 AND 2024)
    SELECT * FROM {{load_daily}}
), second_run AS (
    WITH daily_records AS (
        FROM daily_records
        WHERE file_year BETWEEN 1972 AND 2024
            AND (file_year >= 2023 OR file_year NOT IN (SELECT year(fecha) FROM first_run)))
    SELECT * FROM {{load_daily}}
)
SELECT * FROM second_run
UNION ALL
SELECT * FROM first_run ANTI JOIN second_run USING (base, fecha)
