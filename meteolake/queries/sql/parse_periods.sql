SELECT line_id, fecha, raw_fecha FROM {{decoded_monthly_lines}}
