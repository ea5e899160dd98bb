-- Each distinct forecast line with its key and measures decoded, usable or not.
SELECT DISTINCT
    line_id, landed_at, issue_text, wall, issue_date, fecha AS raw_fecha,
    instant AS elaborado, municipio,
    CASE WHEN regexp_full_match(fecha, '\d{4}-\d\d-\d\d') AND fecha >= '0001'
        THEN try_cast(fecha AS DATE) END AS fecha,
    len(list_filter(
        [*COLUMNS('^(prob|viento|temp|hum|estado|sens|racha|uv|cota).*')],
        lambda value: value <> 'nodato'
    )) > 0 AS has_measure,
    CASE WHEN regexp_full_match(
            COLUMNS('^(prob|temp|hum|estado|sens|uv|cota).*'),
            '[ \t\r\n]*[+-]?\d+(\.0+)?[ \t\r\n]*')
        THEN try_cast(COLUMNS('^(prob|temp|hum|estado|sens|uv|cota).*')::DOUBLE AS INT) END AS '\0',
    CASE WHEN regexp_full_match(
            COLUMNS('^(viento|racha).*'), '[ \t\r\n]*[+-]?0*\d{1,4}(\.\d+)?[ \t\r\n]*')
        THEN round(COLUMNS('^(viento|racha).*')::DOUBLE * 10 / 36, 4) END AS '\0'
FROM forecast_records
JOIN {{issue_times}} ON issue_text = elaborado
