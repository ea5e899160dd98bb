SELECT * EXCLUDE (file_year, raw_fecha, has_measure)
FROM {{decoded_daily_lines}}
WHERE fecha IS NOT NULL AND has_measure AND base IN (SELECT id FROM {{load_stations}})
