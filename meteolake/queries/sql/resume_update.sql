WITH days AS (
    SELECT
        provincia, fecha, last_day(fecha) AS month_end, avg(COLUMNS('^(prec|tmed|velmedia)$')),
        max(COLUMNS('^(presmax|racha|sol|tmax)$')), min(COLUMNS('^(presmin|tmin)$'))
    FROM {{update_history}}
    JOIN {{load_stations}} ON id = base
    GROUP BY provincia, fecha
), months AS (
    SELECT provincia, last_day(fecha) AS month_end, avg(COLUMNS('^(e|hr|q_mar)$'))
    FROM {{updated_monthly_history}}
    JOIN {{load_stations}} ON id = base
    GROUP BY provincia, fecha
)
SELECT * EXCLUDE (month_end) FROM days LEFT JOIN months USING (provincia, month_end)
