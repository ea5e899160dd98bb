WITH lines AS (
    SELECT
        base, fecha, landed_at, line_id, tmed,
        [*COLUMNS(* EXCLUDE (base, fecha, landed_at, line_id))] AS measures
    FROM {{usable_daily_lines}}
), compared AS (
    SELECT *, lag(measures, 1, measures) OVER arrival IS DISTINCT FROM measures AS is_change
    FROM lines
    WINDOW arrival AS (PARTITION BY base, fecha ORDER BY landed_at, line_id)
)
SELECT
    base, fecha, count(*) AS n_lines, count(*) FILTER (is_change) AS n_changes,
    min(landed_at) AS first_landed_at, max(landed_at) FILTER (is_change) AS last_change_at,
    first(tmed ORDER BY landed_at, line_id) AS first_tmed,
    last(tmed ORDER BY landed_at, line_id) AS last_tmed
FROM compared
GROUP BY base, fecha
HAVING bool_or(is_change)
