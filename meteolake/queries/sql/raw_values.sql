-- Each measure of each distinct line that is not blank.
SELECT DISTINCT dataset, line_id, landed_at, measure, token
FROM (
    SELECT 'DIA' AS dataset, line_id, landed_at, measure, token
    FROM (
        UNPIVOT daily_records ON COLUMNS(* EXCLUDE (line_id, landed_at, base, file_year, fecha))
        INTO NAME measure VALUE token)
    UNION ALL
    SELECT 'MES', line_id, landed_at, measure, token
    FROM (
        UNPIVOT monthly_records ON COLUMNS(* EXCLUDE (line_id, landed_at, base, file_year, fecha))
        INTO NAME measure VALUE token)
    WHERE measure NOT IN ('p_max', 'q_max', 'q_min', 'ta_max', 'ta_min', 'w_racha')
    UNION ALL
    SELECT 'PREDICCION', line_id, landed_at, measure, token
    FROM (
        UNPIVOT forecast_records
        ON COLUMNS(* EXCLUDE (line_id, landed_at, elaborado, provincia, municipio, fecha))
        INTO NAME measure VALUE token)
)
WHERE trim(token, e' \t\r\n') <> ''
