SELECT
    *,
    CASE WHEN base IN (SELECT indicativo FROM station_inventory)
        THEN 'no_province' ELSE 'not_listed' END AS reason
FROM (
    SELECT 'DIA' AS dataset, line_id, base, file_year, fecha FROM daily_records
    UNION
    SELECT 'MES', line_id, base, file_year, fecha FROM monthly_records
)
WHERE base NOT IN (SELECT id FROM {{load_stations}})
