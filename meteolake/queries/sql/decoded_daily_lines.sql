-- Each distinct daily line with its date and measures decoded, usable or not.
WITH lines AS (
    SELECT DISTINCT
        line_id, landed_at, base, file_year, fecha AS raw_fecha,
        list_count([*COLUMNS('^(dir|hora|pre|racha|sol|tm|vel).*')]) > 0 AS has_measure,
        dir, prec, presmax, presmin, racha, sol, tmax, tmed, tmin, velmedia,
        replace(lower(COLUMNS('^hora.*')), ':', '.') AS '\0'
    FROM daily_records
)
SELECT
    line_id, landed_at, file_year, raw_fecha, has_measure, base,
    CASE WHEN regexp_full_match(raw_fecha, '\d{4}-\d\d-\d\d') AND raw_fecha >= '0001'
        THEN try_cast(raw_fecha AS DATE) END AS fecha,
    CASE WHEN regexp_full_match(dir, '[ \t\r\n]*[+-]?\d+(\.0+)?[ \t\r\n]*')
        THEN try_cast(dir::DOUBLE AS INT) END AS dir,
    CASE WHEN COLUMNS('^hora.*') = 'varias' THEN -1
        WHEN regexp_full_match(COLUMNS('^hora.*'), '[ \t\r\n]*[+-]?\d+(\.\d+)?[ \t\r\n]*')
        THEN try_cast(COLUMNS('^hora.*') AS DECIMAL(4, 2))::DOUBLE END AS '\0',
    CASE WHEN prec = 'Ip' THEN 0.09
        WHEN regexp_full_match(prec, '[ \t\r\n]*[+-]?\d+(\.\d+)?[ \t\r\n]*')
        THEN try_cast(prec AS DECIMAL(5, 2))::DOUBLE END AS prec,
    CASE WHEN regexp_full_match(
            COLUMNS('^(pres|racha|sol|tm|vel).*'), '[ \t\r\n]*[+-]?\d+(\.\d+)?[ \t\r\n]*')
        THEN COLUMNS('^(pres|racha|sol|tm|vel).*')::DOUBLE END AS '\0'
FROM lines
