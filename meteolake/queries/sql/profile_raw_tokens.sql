SELECT
    dataset, measure, token, count(*) AS n_lines,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM {{raw_values}}
WHERE NOT regexp_full_match(
    CASE WHEN measure LIKE 'hora%' THEN replace(token, ':', '.') ELSE token END,
    '[ \t\r\n]*[+-]?\d+(\.\d+)?[ \t\r\n]*')
GROUP BY ALL
