-- Each station-day with what was forecast for its province the day before.
SELECT
    base, fecha, provincia, altitud, tmax, prec,
    avg(temperatura_maxima) AS raw_forecast, avg(prob_precipitacion) / 100 AS raw_probability
FROM {{load_daily}}
JOIN {{load_stations}} ON id = base
JOIN (SELECT *, municipio[1:2] AS provincia FROM {{standing_forecast_lines}})
    USING (provincia, fecha)
WHERE fecha - issue_date = 1
GROUP BY ALL
