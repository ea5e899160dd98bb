WITH readings AS (
    SELECT
        base, fecha, measure, observed,
        CASE measure WHEN 'tmin' THEN -observed ELSE observed END AS severity
    FROM {{load_daily}} UNPIVOT (observed FOR measure IN (tmax, tmin, prec, racha))
)
SELECT
    own.base, own.fecha, own.measure, own.observed,
    first(past.observed ORDER BY past.severity DESC) AS previous_record,
    first(past.fecha ORDER BY past.severity DESC, past.fecha) AS previous_day
FROM readings AS own
JOIN readings AS past ON past.base = own.base AND past.measure = own.measure
    AND month(past.fecha) = month(own.fecha) AND past.fecha < own.fecha
GROUP BY own.base, own.fecha, own.measure, own.observed, own.severity
HAVING own.severity > max(past.severity) AND year(min(past.fecha)) < year(own.fecha)
