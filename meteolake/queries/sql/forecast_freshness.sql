WITH filled AS (
    SELECT *
    FROM {{standing_forecast_lines}}
    WHERE list_count([*COLUMNS('^(prob|viento|temp|hum|estado|sens|racha|uv|cota).*')]) > 0
), own AS (
    SELECT
        municipio, max(elaborado) AS last_elaborado,
        (DATE '2024-03-31' - max(issue_date))::INT AS age_days,
        list(DISTINCT issue_date) AS dates,
        count(DISTINCT fecha) FILTER (fecha BETWEEN '2024-03-31' AND '2024-04-06') AS n_days_covered
    FROM filled
    GROUP BY municipio
)
SELECT
    municipio, last_elaborado, age_days,
    count(*) FILTER (NOT list_contains(dates, issue_date)) AS n_missed_dates, n_days_covered
FROM own
JOIN (SELECT DISTINCT issue_date FROM filled) ON issue_date >= list_min(dates)
GROUP BY ALL
