SELECT indicativo AS id, provincia, nombre, indsinop, latitud, longitud, altitud
FROM {{converted_stations}}
WHERE indicativo IS NOT NULL AND provincia IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY indicativo ORDER BY landed_at DESC, line_id DESC) = 1
