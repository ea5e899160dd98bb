WITH days AS (
    SELECT base, fecha, tmax FROM {{load_daily}} WHERE tmax IS NOT NULL
), thresholds AS (
    SELECT base, list(tmax ORDER BY tmax)[(9 * count(*) + 9) // 10] AS threshold
    FROM days
    WHERE month(fecha) IN (6, 7, 8)
    GROUP BY base
    HAVING count(*) >= 60
), hot AS (
    SELECT *, fecha - (row_number() OVER (PARTITION BY base ORDER BY fecha))::INT AS run
    FROM days
    JOIN thresholds USING (base)
    WHERE tmax >= threshold
)
SELECT
    base, min(fecha) AS first_day, max(fecha) AS last_day, count(*)::INT AS n_days, threshold,
    max(tmax) AS peak_tmax, first(fecha ORDER BY tmax DESC, fecha) AS peak_day
FROM hot
GROUP BY base, run, threshold
HAVING count(*) >= 3
