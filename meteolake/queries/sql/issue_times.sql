-- Each issue time with its instant and date. DuckDB gives a repeated wall time its later instant,
-- so the hour before is taken where the clock showed the same.
WITH texts AS (
    SELECT DISTINCT
        elaborado AS issue_text,
        CASE WHEN regexp_full_match(elaborado, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND elaborado >= '0001' THEN try_cast(elaborado AS TIMESTAMP) END AS wall
    FROM forecast_records
), zoned AS (
    SELECT *, timezone('Europe/Madrid', wall) AS later, later - INTERVAL 1 HOUR AS earlier
    FROM texts
)
SELECT
    issue_text, wall, wall::DATE AS issue_date,
    CASE WHEN timezone('Europe/Madrid', earlier) = wall THEN earlier ELSE later END AS instant
FROM zoned
