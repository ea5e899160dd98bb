SELECT DISTINCT * EXCLUDE (landed_at, provincia)
FROM forecast_records
WHERE fecha IS NOT NULL AND municipio IS NOT NULL
    AND line_id IN (SELECT line_id FROM {{decoded_forecast_lines}} WHERE has_measure)
