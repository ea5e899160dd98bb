WITH lines AS (
    SELECT *, (provincia, nombre, indsinop, latitud, longitud, altitud) AS attributes
    FROM {{converted_stations}}
    WHERE indicativo IS NOT NULL AND provincia IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY indicativo, landed_at)
), changes AS (
    SELECT *
    FROM lines
    QUALIFY lag(attributes) OVER (PARTITION BY indicativo ORDER BY landed_at)
        IS DISTINCT FROM attributes
)
SELECT
    indicativo AS id, (row_number() OVER versions)::INT AS version_no,
    landed_at AS valid_from, lead(landed_at) OVER versions AS valid_to,
    provincia, nombre, indsinop, latitud, longitud, altitud
FROM changes
WINDOW versions AS (PARTITION BY indicativo ORDER BY landed_at)
