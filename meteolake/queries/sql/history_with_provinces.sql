-- Daily and monthly rows in one shape: the days that each spans, its province and its measures.
WITH history AS (
    SELECT
        'DIA' AS dataset, base, fecha, fecha AS until,
        [*COLUMNS(* EXCLUDE (base, fecha))] AS measures
    FROM {{load_daily}}
    UNION ALL
    SELECT 'MES', base, fecha, last_day(fecha), [*COLUMNS(* EXCLUDE (base, fecha))]
    FROM {{load_monthly}}
)
SELECT history.*, provincia FROM history JOIN {{load_stations}} ON id = base
