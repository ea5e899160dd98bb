WITH RECURSIVE spans AS (
    SELECT
        base, file_year AS first_year,
        least(file_year + CASE WHEN file_year % 4 = 0 THEN 3 ELSE 4 END, 2024) AS last_year
    FROM {{missing_station_years}}
    WHERE dataset = 'DIA'
), requests AS (
    SELECT base, min(first_year) AS first_year, min(last_year) AS last_year FROM spans GROUP BY base
    UNION ALL
    SELECT spans.base, min(spans.first_year), min(spans.last_year)
    FROM requests
    JOIN spans ON spans.base = requests.base AND spans.first_year > requests.last_year
    GROUP BY spans.base
)
SELECT requests.base, requests.first_year, requests.last_year, count(*)::INT AS n_missing
FROM requests
JOIN spans ON spans.base = requests.base
    AND spans.first_year BETWEEN requests.first_year AND requests.last_year
GROUP BY ALL
