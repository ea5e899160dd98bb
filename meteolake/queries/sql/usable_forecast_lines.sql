SELECT
    line_id, landed_at, wall, issue_date,
    elaborado, fecha, municipio, prob_precipitacion, viento_velocidad,
    temperatura_maxima, temperatura_minima, humedad_relativa_maxima, humedad_relativa_minima,
    estado_cielo, sens_termica_maxima, sens_termica_minima, racha_max, uv_max, cota_nieve_prov
FROM {{decoded_forecast_lines}}
WHERE elaborado IS NOT NULL AND fecha IS NOT NULL AND length(municipio) <= 5 AND has_measure
