SELECT line_id, viento_velocidad, racha_max FROM {{decoded_forecast_lines}}
