SELECT
    provincia, fecha, avg(prec) AS prec, max(presmax) AS presmax, min(presmin) AS presmin,
    max(COLUMNS('^(racha|sol|tmax)$')), avg(tmed) AS tmed, min(tmin) AS tmin,
    avg(velmedia) AS velmedia
FROM {{attach_province}}
GROUP BY provincia, fecha
