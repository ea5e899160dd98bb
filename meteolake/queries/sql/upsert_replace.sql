WITH target AS (
    WITH monthly_records AS (FROM monthly_records WHERE landed_at < '2024-03-01 00:00:00+00')
    SELECT * FROM {{load_monthly}}
), batch AS (
    WITH monthly_records AS (FROM monthly_records WHERE landed_at >= '2024-03-01 00:00:00+00')
    SELECT * FROM {{load_monthly}}
)
SELECT *, 'kept' AS status FROM target ANTI JOIN batch USING (base, fecha)
UNION ALL
SELECT *, 'inserted' FROM batch ANTI JOIN target USING (base, fecha)
UNION ALL
SELECT batch.*, CASE WHEN target IS DISTINCT FROM batch THEN 'updated' ELSE 'unchanged' END
FROM batch
JOIN target USING (base, fecha)
