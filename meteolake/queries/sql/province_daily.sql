SELECT days.*, e, hr, q_mar
FROM {{province_daily_stats}} AS days
LEFT JOIN {{province_monthly_stats}} AS months
    ON months.provincia = days.provincia AND last_day(months.fecha) = last_day(days.fecha)
