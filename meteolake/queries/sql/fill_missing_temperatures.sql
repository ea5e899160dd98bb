WITH observed AS (
    SELECT base, fecha, tmed FROM {{load_daily}} WHERE tmed IS NOT NULL
), calendar AS (
    SELECT base, unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY))::DATE AS fecha
    FROM observed
    GROUP BY base
), stations AS (
    SELECT id, altitud FROM {{load_stations}}
), offers AS (
    SELECT
        near.id AS base, fecha, 1 / greatest(distance_km, 1) ** 2 AS weight,
        tmed + coalesce(0.0065 * (donor.altitud - own.altitud), 0) AS offer
    FROM {{nearest_stations}} AS near
    JOIN stations AS own ON own.id = near.id
    JOIN stations AS donor ON donor.id = neighbour_id
    JOIN observed ON observed.base = neighbour_id
)
SELECT
    base, fecha, count(offer)::INT AS n_donors, sum(weight * offer) / sum(weight) AS tmed_estimate
FROM (SELECT * FROM calendar ANTI JOIN observed USING (base, fecha))
LEFT JOIN offers USING (base, fecha)
GROUP BY base, fecha
