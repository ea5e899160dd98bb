WITH issues AS (
    SELECT *, (fecha - issue_date)::INT AS scenario
    FROM {{standing_forecast_lines}}
    WHERE fecha >= issue_date
), errors AS (
    SELECT
        provincia, scenario AS lead_days,
        temperatura_maxima - tmax AS tmax, temperatura_minima - tmin AS tmin,
        viento_velocidad - velmedia AS velmedia, racha_max - racha AS racha
    FROM {{best_known_province_forecasts}}
    JOIN {{province_daily_stats}} USING (provincia, fecha)
)
SELECT
    provincia, lead_days, measure, count(*) AS n_days,
    avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM errors UNPIVOT (miss FOR measure IN (tmax, tmin, velmedia, racha))
GROUP BY ALL
