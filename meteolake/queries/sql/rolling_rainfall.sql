SELECT
    base, fecha,
    sum(prec) OVER (days RANGE INTERVAL 6 DAYS PRECEDING) AS prec_7d,
    sum(prec) OVER (days RANGE INTERVAL 29 DAYS PRECEDING) AS prec_30d,
    sum(prec) OVER (days RANGE INTERVAL 364 DAYS PRECEDING) AS prec_365d,
    sum(prec) OVER (
        PARTITION BY base, year(fecha) - (month(fecha) < 10)::INT ORDER BY fecha
    ) AS prec_water_year,
    count(prec) OVER (days RANGE INTERVAL 364 DAYS PRECEDING) AS n_values_365d
FROM {{load_daily}}
WINDOW days AS (PARTITION BY base ORDER BY fecha)
