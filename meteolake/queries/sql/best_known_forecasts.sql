-- Needs a relation `issues` of forecast rows with a `scenario`. Takes, within each scenario, the
-- newest value of each measure. DuckDB's arg_max skips nulls.
SELECT
    scenario, municipio[1:2] AS provincia, municipio, fecha,
    arg_max(COLUMNS('^(prob|viento|temp|hum|estado|sens|racha|uv|cota).*'), elaborado)
FROM issues
WHERE list_count([*COLUMNS('^(prob|viento|temp|hum|estado|sens|racha|uv|cota).*')]) > 0
GROUP BY scenario, municipio, fecha
