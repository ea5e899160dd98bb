-- By brute force, which is what makes it a check on the grid search.
WITH located AS (
    SELECT id, radians(latitud) AS north, radians(longitud) AS east
    FROM {{load_stations}}
    WHERE latitud IS NOT NULL AND longitud IS NOT NULL
)
SELECT
    a.id, b.id AS neighbour_id,
    2 * 6371 * asin(least(1, sqrt(
        sin((a.north - b.north) / 2) ** 2
        + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ** 2
    ))) AS distance_km
FROM located AS a
JOIN located AS b ON a.id <> b.id
