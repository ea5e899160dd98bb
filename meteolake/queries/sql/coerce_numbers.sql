WITH measures AS (
    SELECT DISTINCT * EXCLUDE (
        landed_at, base, file_year, fecha, p_max, q_max, q_min, ta_max, ta_min, w_racha)
    FROM monthly_records
)
SELECT
    line_id,
    CASE WHEN regexp_full_match(
            COLUMNS(* EXCLUDE (line_id)), '[ \t\r\n]*[+-]?\d+(\.\d+)?[ \t\r\n]*')
        THEN rtrim(rtrim(COLUMNS(* EXCLUDE (line_id))::DECIMAL(38, 18)::VARCHAR, '0'), '.') END
FROM measures
