WITH first_run AS (
    SELECT * FROM {{first_forecast_load}}
), second_run AS (
    SELECT *
    FROM {{standing_forecast_lines}}
    ANTI JOIN first_run USING (elaborado, fecha, municipio)
    WHERE wall > (SELECT coalesce(max(issue_date) - 10, '-infinity') FROM first_run)
)
SELECT * EXCLUDE (line_id, landed_at, wall, issue_date)
FROM (FROM first_run UNION ALL FROM second_run)
