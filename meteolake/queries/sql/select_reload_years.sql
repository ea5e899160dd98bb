WITH lines AS (
    SELECT 'DIA' AS dataset, line_id, landed_at, file_year FROM daily_records
    UNION
    SELECT 'MES', line_id, landed_at, file_year FROM monthly_records
), years AS (
    SELECT dataset, file_year FROM lines
    UNION
    SELECT dataset, unnest(range(1972, 2025))::INT FROM (VALUES ('DIA'), ('MES')) AS names(dataset)
), present AS (
    WITH station_inventory AS (FROM station_inventory WHERE landed_at < '2024-03-01 00:00:00+00'),
        daily_records AS (FROM daily_records WHERE landed_at < '2024-03-01 00:00:00+00'),
        monthly_records AS (FROM monthly_records WHERE landed_at < '2024-03-01 00:00:00+00')
    SELECT 'DIA' AS dataset, year(fecha)::INT AS file_year, true AS is_stored FROM {{load_daily}}
    UNION
    SELECT 'MES', year(fecha)::INT, true FROM {{load_monthly}}
)
SELECT
    dataset, file_year,
    CASE
        WHEN file_year NOT BETWEEN 1972 AND 2024 THEN 'out_of_range'
        WHEN file_year >= 2023 THEN 'open' WHEN is_stored THEN 'closed' ELSE 'absent'
    END AS reason,
    reason IN ('open', 'absent') AS selected,
    count(line_id) AS n_lines,
    count(*) FILTER (landed_at >= '2024-03-01 00:00:00+00') AS n_new_lines
FROM years
LEFT JOIN present USING (dataset, file_year)
LEFT JOIN lines USING (dataset, file_year)
GROUP BY dataset, file_year, is_stored
