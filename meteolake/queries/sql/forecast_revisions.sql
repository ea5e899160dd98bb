WITH steps AS (
    SELECT
        municipio, fecha, elaborado, temperatura_maxima AS tmax,
        tmax::BIGINT - lag(tmax) OVER (PARTITION BY municipio, fecha ORDER BY elaborado) AS step
    FROM {{load_forecasts}}
    WHERE temperatura_maxima IS NOT NULL
)
SELECT
    municipio, fecha, count(*) AS n_issues,
    first(tmax ORDER BY elaborado) AS first_tmax,
    last(tmax ORDER BY elaborado) AS last_tmax,
    count(*) FILTER (step <> 0) AS n_changes,
    first(try_cast(step AS INT) ORDER BY abs(step) DESC NULLS LAST, elaborado) AS largest_step,
    first(elaborado ORDER BY abs(step) DESC NULLS LAST, elaborado) AS largest_step_at
FROM steps
GROUP BY municipio, fecha
HAVING count(*) >= 2
