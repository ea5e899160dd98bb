SELECT line_id, COLUMNS('^hora.*') FROM {{decoded_daily_lines}}
