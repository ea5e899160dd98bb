WITH lines AS (
    SELECT
        *,
        max(issue_date) OVER (
            ORDER BY timezone('UTC', landed_at)::DATE
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) - 10 AS cutoff
    FROM {{usable_forecast_lines}}
)
SELECT * EXCLUDE (line_id, landed_at, wall, issue_date, cutoff)
FROM lines
WHERE cutoff IS NULL OR wall > cutoff
QUALIFY row_number() OVER (PARTITION BY elaborado, fecha, municipio ORDER BY landed_at, line_id) = 1
