SELECT DISTINCT
    line_id,
    nullif(COLUMNS('^(prob|viento|temp|hum|estado|sens|racha|uv|cota).*'), 'nodato') AS '\0'
FROM forecast_records
