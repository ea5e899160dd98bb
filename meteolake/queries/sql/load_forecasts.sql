SELECT * EXCLUDE (line_id, landed_at, wall, issue_date) FROM {{standing_forecast_lines}}
