WITH target AS (
    SELECT * EXCLUDE (line_id, landed_at, wall, issue_date) FROM {{first_forecast_load}}
), batch AS (
    WITH forecast_records AS (FROM forecast_records WHERE landed_at >= '2024-03-20 00:00:00+00')
    SELECT * FROM {{load_forecasts}}
)
SELECT *, 'inserted' AS status FROM batch ANTI JOIN target USING (elaborado, fecha, municipio)
UNION ALL
SELECT target.*, CASE WHEN target IS DISTINCT FROM batch THEN 'conflict' ELSE 'duplicate' END
FROM target
JOIN batch USING (elaborado, fecha, municipio)
