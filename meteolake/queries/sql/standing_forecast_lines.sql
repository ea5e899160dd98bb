-- The oldest usable line of each issue, day and municipality.
SELECT *
FROM {{usable_forecast_lines}}
QUALIFY row_number() OVER (PARTITION BY elaborado, fecha, municipio ORDER BY landed_at, line_id) = 1
