WITH stations AS (
    SELECT provincia, count(*) AS n FROM {{load_stations}} GROUP BY ALL
), municipalities AS (
    SELECT municipio[1:2] AS provincia, count(DISTINCT municipio) AS n
    FROM {{load_forecasts}}
    GROUP BY ALL
)
SELECT
    provincia, nombre,
    coalesce(stations.n, 0) AS n_stations, coalesce(municipalities.n, 0) AS n_municipalities
FROM stations
FULL JOIN municipalities USING (provincia)
LEFT JOIN provinces ON codigo = provincia
