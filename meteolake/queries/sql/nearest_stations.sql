SELECT
    id,
    (row_number() OVER (PARTITION BY id ORDER BY round(distance_km, 6), neighbour_id))::INT
        AS neighbour_no,
    neighbour_id, distance_km
FROM {{station_distances}}
QUALIFY neighbour_no <= 5
