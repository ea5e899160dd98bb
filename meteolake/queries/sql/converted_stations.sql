-- Each inventory line with its province code, decimal coordinates and numeric altitude.
SELECT DISTINCT
    line_id, landed_at, indicativo, codigo AS provincia, nombre, indsinop,
    CASE WHEN regexp_full_match(COLUMNS('^(latitud|longitud)$'), '(?s)[0-9]{6}.') THEN
        (COLUMNS('^(latitud|longitud)$')[1:2]::INT
            + COLUMNS('^(latitud|longitud)$')[3:4]::INT / 60
            + COLUMNS('^(latitud|longitud)$')[5:6]::INT / 3600)
        * CASE WHEN COLUMNS('^(latitud|longitud)$')[7] IN ('S', 'W') THEN -1 ELSE 1 END
    END AS '\1',
    CASE WHEN regexp_full_match(altitud, '[ \t\r\n]*[+-]?\d+(\.\d+)?[ \t\r\n]*')
        THEN altitud::DOUBLE END AS altitud
FROM station_inventory
LEFT JOIN province_keys ON lookup_name
    = trim(split_part(translate(upper(provincia), 'ÁÉÍÓÚ', 'AEIOU'), '/', 1), e' \t\r\n')
