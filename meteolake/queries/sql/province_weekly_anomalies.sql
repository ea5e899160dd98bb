WITH weeks AS (SELECT * FROM {{province_weekly}} WHERE tmed IS NOT NULL)
SELECT
    own.provincia, own.anio, own.semana, count(other.anio) AS n_years, own.tmed,
    own.tmed - avg(other.tmed) AS tmed_anomaly, own.prec - avg(other.prec) AS prec_anomaly
FROM weeks AS own
LEFT JOIN weeks AS other
    ON other.provincia = own.provincia AND other.semana = own.semana AND other.anio <> own.anio
GROUP BY own.provincia, own.anio, own.semana, own.tmed, own.prec
