SELECT
    base,
    CASE
        WHEN dir <= 2 OR dir >= 34 THEN 'N' WHEN dir <= 6 THEN 'NE' WHEN dir <= 11 THEN 'E'
        WHEN dir <= 15 THEN 'SE' WHEN dir <= 20 THEN 'S' WHEN dir <= 24 THEN 'SW'
        WHEN dir <= 29 THEN 'W' ELSE 'NW'
    END AS sector,
    count(*) AS n_days, count(*) / sum(count(*)) OVER (PARTITION BY base) AS day_share,
    avg(racha) AS mean_racha, max(racha) AS max_racha
FROM {{load_daily}}
WHERE racha IS NOT NULL AND dir BETWEEN 1 AND 36
GROUP BY base, sector
