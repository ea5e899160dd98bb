SELECT days.*, provincia
FROM {{load_daily}} AS days
JOIN {{load_stations}} ON id = base
