-- Needs a relation `issues` of forecast rows with a `scenario`.
SELECT
    scenario, provincia, fecha,
    avg(COLUMNS('^(prob|viento).*')), max(COLUMNS('_max|^cota')), min(COLUMNS('_minima$'))
FROM {{best_known_forecasts}}
GROUP BY scenario, provincia, fecha
