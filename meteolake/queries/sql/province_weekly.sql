SELECT
    provincia, isoyear(lunes)::INT AS anio, week(lunes)::INT AS semana, lunes,
    avg(COLUMNS('^(e|hr|prec|q_mar|sol|tmed|velmedia)$')),
    max(COLUMNS('^(presmax|racha|tmax)$')),
    min(COLUMNS('^(presmin|tmin)$')),
    stddev_pop(COLUMNS('^(tmed|tmax|tmin)$')) AS '\1_desviacion'
FROM (SELECT *, date_trunc('week', fecha)::DATE AS lunes FROM {{province_daily}})
GROUP BY provincia, lunes
