SELECT base, fecha, nombre, indsinop, prec, NULL::DOUBLE AS sol, tmax, tmed, tmin
FROM {{load_daily}}
JOIN {{load_stations}} ON id = base
