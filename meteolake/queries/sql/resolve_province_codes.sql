SELECT DISTINCT line_id, provincia, codigo
FROM station_inventory
LEFT JOIN province_keys ON lookup_name
    = trim(split_part(translate(upper(provincia), 'ÁÉÍÓÚ', 'AEIOU'), '/', 1), e' \t\r\n')
