WITH daily_records AS (FROM daily_records WHERE file_year BETWEEN 1972 AND 2024),
    monthly_records AS (FROM monthly_records WHERE file_year BETWEEN 1972 AND 2024)
SELECT table_name, year(fecha)::INT AS anio, count(*) AS n_rows
FROM (
    SELECT 'dias' AS table_name, fecha FROM {{load_daily}}
    UNION ALL SELECT 'meses', fecha FROM {{load_monthly}}
    UNION ALL SELECT 'prediccion', fecha FROM {{load_forecasts}}
)
GROUP BY ALL
