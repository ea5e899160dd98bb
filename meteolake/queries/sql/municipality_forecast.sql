WITH issues AS (SELECT *, 0 AS scenario FROM {{load_forecasts}})
SELECT * EXCLUDE (scenario) FROM {{best_known_forecasts}}
