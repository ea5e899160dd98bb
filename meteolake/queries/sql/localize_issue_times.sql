SELECT line_id, elaborado, issue_date FROM {{decoded_forecast_lines}}
