SELECT
    elaborado,
    coalesce(wall > (
        SELECT coalesce(max(issue_date) - 10, '-infinity') FROM {{first_forecast_load}}
    ), false) AS selected,
    count(DISTINCT line_id) AS n_lines,
    count(DISTINCT line_id) FILTER (landed_at >= '2024-03-20 00:00:00+00') AS n_new_lines
FROM forecast_records
JOIN {{issue_times}} ON issue_text = elaborado
GROUP BY elaborado, wall
