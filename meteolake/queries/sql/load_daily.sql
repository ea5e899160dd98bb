SELECT * EXCLUDE (line_id, landed_at)
FROM {{usable_daily_lines}}
QUALIFY row_number() OVER (PARTITION BY base, fecha ORDER BY landed_at DESC, line_id DESC) = 1
