WITH centred AS (
    SELECT
        base, year(fecha)::INT AS anio,
        anio - avg(anio) OVER season AS x, tm_mes - avg(tm_mes) OVER season AS y
    FROM {{load_monthly}}
    WHERE tm_mes IS NOT NULL
    WINDOW season AS (PARTITION BY base, month(fecha))
), slopes AS (
    SELECT base, sum(x * y) / nullif(sum(x * x), 0) AS slope
    FROM centred
    GROUP BY base
    HAVING count(*) >= 60
)
SELECT
    base, count(*) AS n_months, min(anio) AS first_year, max(anio) AS last_year,
    10 * slope AS trend_per_decade, sqrt(avg((y - slope * x) ** 2)) AS rmse
FROM centred
JOIN slopes USING (base)
GROUP BY base, slope
