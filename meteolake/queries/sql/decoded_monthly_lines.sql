-- Each distinct monthly line with its month and measures decoded, usable or not.
SELECT DISTINCT
    line_id, landed_at, base, fecha AS raw_fecha,
    CASE WHEN regexp_full_match(fecha, '\d{4}-\d\d?') AND fecha >= '0001'
        THEN try_cast(fecha || '-01' AS DATE) END AS fecha,
    list_count([*COLUMNS(* EXCLUDE (
        line_id, landed_at, base, file_year, fecha, p_max, q_max, q_min, ta_max, ta_min, w_racha
    ))]) > 0 AS has_measure,
    CASE WHEN regexp_full_match(
            COLUMNS('^(e|glo|hr|n|p_sol|w_med|w_rec).*'), '[ \t\r\n]*[+-]?\d+(\.0+)?[ \t\r\n]*')
        THEN try_cast(COLUMNS('^(e|glo|hr|n|p_sol|w_med|w_rec).*')::DOUBLE AS INT) END AS '\0',
    CASE WHEN regexp_full_match(
            COLUMNS('^(inso|p_mes|q_mar|q_med|t[ims]_).*'), '[ \t\r\n]*[+-]?\d+(\.\d+)?[ \t\r\n]*')
        THEN COLUMNS('^(inso|p_mes|q_mar|q_med|t[ims]_).*')::DOUBLE END AS '\0'
FROM monthly_records
