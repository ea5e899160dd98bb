WITH observed AS (
    SELECT provincia, fecha, 'observed' AS origin, tmax, tmin, velmedia, racha, prec
    FROM {{province_daily_stats}}
)
SELECT *, NULL::DOUBLE AS prob_precipitacion FROM observed
UNION ALL
SELECT
    provincia, fecha, 'forecast', temperatura_maxima, temperatura_minima, viento_velocidad,
    racha_max, NULL, prob_precipitacion
FROM {{province_forecast}}
ANTI JOIN observed USING (provincia, fecha)
