-- Every node of the five nearest circles of latitude is tried for every station.
WITH nodes AS (
    SELECT id AS base, latitud, longitud, (round(latitud * 4) + step)::INT AS lat_index, lon_index::INT AS lon_index
    FROM {{load_stations}}, range(-2, 3) AS steps(step), range(-719, 721) AS ring(lon_index)
    WHERE abs(latitud) <= 89 AND longitud IS NOT NULL
), near AS (
    SELECT base, lat_index, lon_index, 2 * 6371 * asin(least(1, sqrt(
        sin(radians(latitud - lat_index / 4) / 2) ** 2
        + cos(radians(latitud)) * cos(radians(lat_index / 4)) * sin(radians(longitud - lon_index / 4) / 2) ** 2
    ))) AS km, greatest(km, 1) ** (-2) AS weight
    FROM nodes WHERE km <= 30
)
SELECT
    lat_index, lon_index, fecha, count(*) AS n_donors, min(km) AS nearest_km,
    weighted_avg(tmax, weight) AS tmax, weighted_avg(tmed, weight) AS tmed,
    weighted_avg(tmin, weight) AS tmin, weighted_avg(prec, weight) AS prec
FROM {{load_daily}} JOIN near USING (base)
WHERE coalesce(tmax, tmed, tmin, prec) IS NOT NULL
GROUP BY ALL
