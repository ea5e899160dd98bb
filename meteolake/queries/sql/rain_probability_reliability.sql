SELECT
    (fecha - issue_date)::INT AS lead_days,
    least(prob_precipitacion // 10 * 10, 90) AS band,
    count(*) AS n_pairs,
    avg(prob_precipitacion / 100) AS mean_probability,
    avg((prec >= 0.1)::INT) AS wet_share,
    avg((prob_precipitacion / 100 - (prec >= 0.1)::INT) ** 2) AS brier
FROM (SELECT *, municipio[1:2] AS provincia FROM {{standing_forecast_lines}})
JOIN {{attach_province}} USING (provincia, fecha)
WHERE prob_precipitacion BETWEEN 0 AND 100 AND fecha >= issue_date AND prec IS NOT NULL
GROUP BY ALL
