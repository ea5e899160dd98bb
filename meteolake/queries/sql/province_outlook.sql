WITH issues AS (SELECT *, DATE '2024-03-28' AS scenario FROM {{load_forecasts}})
SELECT * EXCLUDE (as_of) FROM {{best_known_outlooks}}
