WITH RECURSIVE links AS (
    SELECT id, neighbour_id FROM {{station_distances}} WHERE distance_km <= 0.3
), reach(id, reached) AS (
    SELECT id, id FROM {{load_stations}}
    UNION
    SELECT reach.id, neighbour_id FROM reach JOIN links ON links.id = reached
)
SELECT id, min(reached) AS site_id, count(*) AS n_stations FROM reach GROUP BY id
