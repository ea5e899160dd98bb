SELECT indicativo, provincia, nombre, indsinop, latitud, longitud, altitud
FROM {{converted_stations}}
WHERE landed_at = (SELECT max(landed_at) FROM station_inventory)
