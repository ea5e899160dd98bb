WITH forecast_records AS (FROM forecast_records WHERE landed_at < '2024-03-20 00:00:00+00')
SELECT * FROM {{standing_forecast_lines}}
