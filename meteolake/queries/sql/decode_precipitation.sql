SELECT DISTINCT line_id, decoded.prec, daily_records.prec AS raw_prec
FROM {{decoded_daily_lines}} AS decoded
JOIN daily_records USING (line_id)
