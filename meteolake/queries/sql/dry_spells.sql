WITH dry AS (
    SELECT provincia, year(fecha)::INT AS anio, fecha
    FROM {{attach_province}}
    WHERE prec IS NOT NULL
    GROUP BY provincia, fecha
    HAVING 10 * count(*) FILTER (prec >= 1) < count(*)
), numbered AS (
    SELECT *, fecha - (row_number() OVER (PARTITION BY provincia ORDER BY fecha))::INT AS run
    FROM dry
), spells AS (
    SELECT
        provincia, anio, min(fecha) AS first_day, max(fecha) AS last_day, count(*)::INT AS n_days
    FROM numbered
    GROUP BY provincia, anio, run
)
SELECT *, (sum(n_days) OVER (PARTITION BY provincia, anio))::BIGINT AS n_dry_days
FROM spells
QUALIFY row_number() OVER (PARTITION BY provincia, anio ORDER BY n_days DESC, first_day) = 1
