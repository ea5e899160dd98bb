WITH days AS (SELECT *, try_cast(tmax AS DECIMAL(30, 10)) AS exact_tmax FROM {{load_daily}})
SELECT base, fecha, 'tmin_above_tmax' AS check_name, tmin AS observed FROM days WHERE tmin > tmax
UNION ALL SELECT base, fecha, 'tmed_outside', tmed FROM days WHERE tmed < tmin OR tmed > tmax
UNION ALL SELECT base, fecha, 'presmin_above_presmax', presmin FROM days WHERE presmin > presmax
UNION ALL SELECT base, fecha, 'wind_above_gust', velmedia FROM days WHERE velmedia > racha
UNION ALL SELECT base, fecha, 'negative_rain', prec FROM days WHERE prec < 0
UNION ALL SELECT base, fecha, 'sun_out_of_range', sol FROM days WHERE sol < 0 OR sol > 24
UNION ALL
SELECT own.base, own.fecha, 'tmax_spike', own.tmax
FROM days AS own
JOIN days AS earlier ON earlier.base = own.base AND earlier.fecha = own.fecha - 1
JOIN days AS later ON later.base = own.base AND later.fecha = own.fecha + 1
WHERE own.exact_tmax - earlier.exact_tmax > 15 AND own.exact_tmax - later.exact_tmax > 15
