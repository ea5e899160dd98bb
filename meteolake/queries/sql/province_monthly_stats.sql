SELECT provincia, fecha, avg(COLUMNS('^(e|hr|q_mar)$')), count(*) AS n_stations
FROM {{load_monthly}}
JOIN {{load_stations}} ON id = base
GROUP BY provincia, fecha
