WITH reports AS (
    SELECT base, fecha
    FROM {{load_daily}}
    WHERE list_count([*COLUMNS(* EXCLUDE (base, fecha))]) > 0
), spans AS (
    SELECT
        base, fecha + 1 AS first_day, max(fecha) OVER () AS end_date,
        coalesce(lead(fecha) OVER (PARTITION BY base ORDER BY fecha) - 1, end_date) AS last_day
    FROM reports
)
SELECT
    base, first_day, last_day, (last_day - first_day + 1)::INT AS n_days,
    last_day = end_date AS ongoing
FROM spans
WHERE first_day <= last_day
