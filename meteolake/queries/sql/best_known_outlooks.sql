-- Needs a relation `issues` of forecast rows whose `scenario` is the first day of an outlook.
SELECT
    scenario AS as_of, provincia,
    avg(COLUMNS('^(prob|viento).*')), max(COLUMNS('_max|^cota')), min(COLUMNS('_minima$')),
    stddev_pop(temperatura_minima) AS tmin_desviacion
FROM {{best_known_province_forecasts}}
WHERE fecha - scenario BETWEEN 0 AND 6
GROUP BY scenario, provincia
