SELECT
    base, month(fecha)::INT AS mes, count(*) AS n_years,
    min(year(fecha))::INT AS first_year, max(year(fecha))::INT AS last_year,
    avg(COLUMNS('^(tm_mes|tm_max|tm_min|p_mes)$')),
    stddev_pop(tm_mes) AS tm_mes_desviacion, median(p_mes) AS p_mes_median
FROM {{load_monthly}}
GROUP BY base, mes
