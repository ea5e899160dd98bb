WITH days AS (
    SELECT DISTINCT timezone('UTC', landed_at)::DATE AS scenario FROM forecast_records
), issues AS (
    SELECT *
    FROM {{standing_forecast_lines}}
    JOIN days ON timezone('UTC', landed_at)::DATE <= scenario AND scenario <= fecha
)
SELECT * FROM {{best_known_outlooks}}
