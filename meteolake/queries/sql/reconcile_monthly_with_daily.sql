SELECT
    months.base, months.fecha, count(*) AS n_days,
    CASE WHEN count(prec) = span THEN p_mes - sum(prec) END AS p_mes_diff,
    CASE WHEN count(prec) = span THEN np_001 - count(*) FILTER (prec >= 0.1) END AS np_001_diff,
    CASE WHEN count(tmed) = span THEN tm_mes - avg(tmed) END AS tm_mes_diff,
    CASE WHEN count(tmax) = span THEN nt_30 - count(*) FILTER (tmax >= 30) END AS nt_30_diff,
    CASE WHEN count(tmin) = span THEN nt_00 - count(*) FILTER (tmin <= 0) END AS nt_00_diff
FROM (SELECT *, day(last_day(fecha)) AS span FROM {{load_monthly}}) AS months
JOIN {{load_daily}} AS days
    ON days.base = months.base AND last_day(days.fecha) = last_day(months.fecha)
GROUP BY months.base, months.fecha, span, p_mes, np_001, tm_mes, nt_30, nt_00
