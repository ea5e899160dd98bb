SELECT line_id, indicativo, latitud, longitud FROM {{converted_stations}}
