WITH newest AS (
    SELECT line_id, base, fecha
    FROM {{decoded_monthly_lines}}
    WHERE fecha IS NOT NULL AND base IN (SELECT id FROM {{load_stations}})
    QUALIFY row_number() OVER (PARTITION BY base, fecha ORDER BY landed_at DESC, line_id DESC) = 1
), fields AS (
    SELECT DISTINCT
        line_id, measure,
        regexp_extract(
            trim(reading, e' \t\r\n'), '^(?:(\d\d)/)?([+-]?\d+(?:\.\d+)?)\(([^()]*)\)$',
            ['dir', 'amount', 'note']) AS parts
    FROM monthly_records
    UNPIVOT (reading FOR measure IN (p_max, q_max, q_min, ta_max, ta_min, w_racha))
)
SELECT
    base, fecha, measure, parts.amount::DOUBLE AS amount, try_cast(parts.dir AS INT) AS dir,
    CASE WHEN regexp_full_match(parts.note, '\d\d?')
        THEN try_cast(strftime(fecha, '%Y-%m-') || parts.note AS DATE) END AS happened_on
FROM newest
JOIN fields USING (line_id)
WHERE parts.amount <> '' AND (coalesce(parts.dir, '') <> '') = (measure = 'w_racha')
