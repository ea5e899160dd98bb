WITH named AS (
    SELECT
        line_id, provincia, coalesce(preferred, trim(provincia, e' \t\r\n')) AS preferred,
        codigo AS direct_codigo
    FROM {{resolve_province_codes}}
    LEFT JOIN province_aliases ON spelling = trim(provincia, e' \t\r\n')
)
SELECT named.*, codigo
FROM named
LEFT JOIN province_keys ON lookup_name
    = trim(split_part(translate(upper(preferred), 'ÁÉÍÓÚ', 'AEIOU'), '/', 1), e' \t\r\n')
