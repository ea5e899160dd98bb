WITH stale AS (SELECT * FROM {{update_history}}), whole AS (SELECT * FROM {{load_daily}})
SELECT whole.*, CASE WHEN stale.base IS NULL THEN 'inserted' ELSE 'updated' END AS status
FROM whole
LEFT JOIN stale ON stale.base = whole.base AND stale.fecha = whole.fecha
WHERE whole IS DISTINCT FROM stale
