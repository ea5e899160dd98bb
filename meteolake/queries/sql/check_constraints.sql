-- A line has a bad value if it says more things than its decoded form holds.
WITH stated AS (
    SELECT dataset, line_id, count(*) AS n_stated
    FROM {{raw_values}}
    WHERE (measure, token) <> ('prec', 'Acum') AND (dataset, token) <> ('PREDICCION', 'nodato')
    GROUP BY ALL
    UNION ALL
    SELECT 'BASES', line_id, count(DISTINCT field)
    FROM station_inventory UNPIVOT (token FOR field IN (latitud, longitud, altitud))
    WHERE trim(token, e' \t\r\n') <> ''
    GROUP BY ALL
), lines AS (
    SELECT
        'bases' AS table_name, 'BASES' AS dataset, line_id, landed_at, [indicativo] AS raw_key,
        indicativo IS NULL AS has_bad_key, provincia IS NULL AS has_bad_code,
        list_count([latitud, longitud, altitud]) AS n_decoded
    FROM {{converted_stations}}
    UNION ALL
    SELECT
        'dias', 'DIA', line_id, landed_at, [base, raw_fecha],
        fecha IS NULL, base NOT IN (SELECT id FROM {{load_stations}}),
        list_count([*COLUMNS('^(dir|hora|pre|racha|sol|tm|vel).*')])
    FROM {{decoded_daily_lines}}
    UNION ALL
    SELECT
        'meses', 'MES', line_id, landed_at, [base, raw_fecha],
        fecha IS NULL, base NOT IN (SELECT id FROM {{load_stations}}),
        list_count([*COLUMNS(* EXCLUDE (line_id, landed_at, base, raw_fecha, fecha, has_measure))])
    FROM {{decoded_monthly_lines}}
    WHERE raw_fecha IS NULL OR raw_fecha NOT LIKE '%-13'
    UNION ALL
    SELECT
        'prediccion', 'PREDICCION', line_id, landed_at, [issue_text, raw_fecha, municipio],
        elaborado IS NULL OR fecha IS NULL OR municipio IS NULL, length(municipio) > 5,
        list_count([*COLUMNS('^(prob|viento|temp|hum|estado|sens|racha|uv|cota).*')])
    FROM {{decoded_forecast_lines}}
), counts AS (
    SELECT
        table_name, count(line_id) AS n_lines,
        count(*) FILTER (has_bad_key) AS bad_key,
        count(*) FILTER (list_count(raw_key) = len(raw_key))
            - count(DISTINCT (landed_at, raw_key)) FILTER (list_count(raw_key) = len(raw_key))
            AS duplicate_key,
        count(*) FILTER (n_stated > n_decoded) AS bad_value,
        count(*) FILTER (has_bad_code) AS bad_code
    FROM (VALUES ('bases'), ('dias'), ('meses'), ('prediccion')) AS names(table_name)
    LEFT JOIN lines USING (table_name)
    LEFT JOIN stated USING (dataset, line_id)
    GROUP BY table_name
)
SELECT table_name, check_name, n_lines, n_violations
FROM counts UNPIVOT (n_violations FOR check_name IN (bad_key, duplicate_key, bad_value, bad_code))
