"""Spatial station analytics: nearest neighbours, site clustering and temperature imputation.

All jobs avoid a cross join of stations. Stations are first deduplicated by location, which prevents
skew from co-located stations, and the locations are then joined on grid cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions import geo
from meteolake.operators.components import connected_components
from meteolake.operators.joins import skewed_join
from meteolake.operators.merge import top_n_per_key
from meteolake.runtime import checkpoint

NUM_NEIGHBOURS = 5
SITE_LINK_KM = 0.3
LAPSE_DEGREES_PER_METRE = 0.0065

_TOP_LEVEL = geo.GRID_LEVELS - 1
_MILLIMETRE_DIGITS = 6
# Cells above this level (25 km) may contain a large share of all locations, so they are salted.
_LAST_UNSALTED_LEVEL = 11


def _get_station_locations(
    stations: DataFrame, network: str | None = None
) -> DataFrame:
    """Return each `id` with its `place` and Cartesian `point`, both null without coordinates."""
    has_coords = F.col("latitud").isNotNull() & F.col("longitud").isNotNull()
    location = F.struct(
        "latitud", "longitud", (F.col(network) if network else F.lit(0)).alias("net")
    )
    return stations.select(
        "id",
        F.when(has_coords, location).alias("place"),
        F.when(has_coords, geo.to_cartesian(location)).alias("point"),
    )


def _cell_size_km(level: Column) -> Column:
    return geo.FINEST_CELL_KM * F.pow(2.0, level)


def _explode_grid_levels(
    df: DataFrame, levels: Iterable[int] = range(geo.GRID_LEVELS)
) -> DataFrame:
    """Explode rows by `level` and add their `cell`. Cell size doubles until one covers the globe."""
    exploded = df.withColumn(
        "level", F.explode(F.lit(sorted(levels)).cast("array<int>"))
    )
    cell = geo.get_cell_id(F.col("point"), _cell_size_km(F.col("level")))
    return exploded.withColumns({"cell": cell, "net": F.col("place.net")})


def _add_search_radius(locations: DataFrame, k: int) -> DataFrame:
    """Add a `radius` covering `k` other locations, based on the smallest cell with that many.

    Each cell contributes at most `k + 1` locations to its parent, which bounds the group size. A
    cell also sets the radius only for searches from its sparse child cells, so each location is a
    candidate a bounded number of times per level, regardless of spatial skew.
    """
    members = F.col("members")
    parent = geo.get_cell_id(F.col("point"), _cell_size_km(F.col("level") + 1)).alias(
        "parent"
    )
    distances = F.transform(
        "pool", lambda other: geo.distance_km(F.col("place"), other)
    )
    max_radius = F.lit(math.pi * geo.EARTH_RADIUS_KM)
    radii = (
        top_n_per_key(
            _explode_grid_levels(locations), ["net", "level", "cell"], ["place"], k + 1
        )
        .groupBy("net", "level", "cell", parent)
        .agg(F.collect_list("place").alias("members"))
        .groupBy("net", "level", "parent")
        .agg(
            F.flatten(F.collect_list(members)).alias("pool"),
            F.flatten(F.collect_list(F.when(F.size(members) <= k, members))).alias(
                "sparse"
            ),
        )
        .filter((F.size("pool") > k) | (F.col("level") == _TOP_LEVEL))
        .select("pool", F.explode("sparse").alias("place"))
        .select(
            "place",
            F.coalesce(F.get(F.sort_array(distances), k), max_radius).alias("radius"),
        )
    )
    # A location that was never in a sparse cell has at least `k` others in its finest cell.
    radius = (
        F.coalesce("radius", F.lit(2 * geo.FINEST_CELL_KM))
        + 2 * 10.0**-_MILLIMETRE_DIGITS
    )
    return locations.join(radii, "place", "left").withColumn("radius", radius)


def _join_within_radius(queries: DataFrame, locations: DataFrame) -> DataFrame:
    """Join each query's `place` to locations within its `radius`, adding `ids` and `distance_km`.

    Each query uses the finest grid level whose cells span its search diameter. Only isolated
    locations query large cells, so replicating those queries for every salt is cheap. Candidate
    locations are exploded only to the levels that some query uses.
    """
    radius, level = F.col("radius"), F.col("level")
    covering_level = F.ceil(F.log2(2 * radius / geo.FINEST_CELL_KM)).cast("int")
    n_salts = F.pow(2.0, F.greatest(level - _LAST_UNSALTED_LEVEL, F.lit(0))).cast("int")
    queries = checkpoint(
        queries.withColumn(
            "level", F.least(F.greatest(covering_level, F.lit(0)), F.lit(_TOP_LEVEL))
        )
    )
    (levels,) = queries.agg(F.collect_set(level)).first()
    query_cells = (
        queries.withColumns({"side": _cell_size_km(level), "net": F.col("place.net")})
        .withColumn(
            "cell",
            F.explode(geo.get_covering_cells(F.col("point"), radius, F.col("side"))),
        )
        .withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    )
    candidates = (
        _explode_grid_levels(locations, levels)
        .withColumn("salt", F.pmod(F.hash("place"), n_salts))
        .select(F.col("place").alias("other"), "ids", "net", "level", "cell", "salt")
    )
    return (
        query_cells.join(candidates, ["net", "level", "cell", "salt"])
        .withColumn("distance_km", geo.distance_km(F.col("place"), F.col("other")))
        .filter(F.col("distance_km") <= radius)
    )


def nearest_stations(
    stations: DataFrame, k: int = NUM_NEIGHBOURS, network: str | None = None
) -> DataFrame:
    """Return the exact `k` nearest neighbours of each station with coordinates, at any distance.

    Distances are compared to the millimetre, with ties broken by id. The search is partitioned by
    the `network` column, and a station gets neighbours in each network it belongs to.
    """
    located = checkpoint(
        _get_station_locations(stations, network).filter(F.col("place").isNotNull())
    )
    # Among co-located stations, only the lowest `k + 1` ids can be selected as neighbours.
    locations = (
        top_n_per_key(located, ["place"], ["id"], k + 1)
        .groupBy("place")
        .agg(F.first("point").alias("point"), F.collect_list("id").alias("ids"))
    )
    candidates = _join_within_radius(
        _add_search_radius(locations.drop("ids"), k), locations
    ).select(
        "place",
        F.round("distance_km", _MILLIMETRE_DIGITS).alias("rank_km"),
        F.explode("ids").alias("neighbour_id"),
        "distance_km",
    )
    ranked = F.sort_array(
        F.collect_list(F.struct("rank_km", "neighbour_id", "distance_km"))
    )
    nearest = (
        top_n_per_key(candidates, ["place"], ["rank_km", "neighbour_id"], k + 1)
        .groupBy("place")
        .agg(ranked.alias("nearest"))
    )
    neighbours = F.slice(
        F.filter("nearest", lambda n: n["neighbour_id"] != F.col("id")), 1, k
    )
    return (
        skewed_join(located, nearest, "place")
        .select("id", F.posexplode(neighbours).alias("index", "n"))
        .select(
            "id",
            (F.col("index") + 1).alias("neighbour_no"),
            "n.neighbour_id",
            "n.distance_km",
        )
    )


def station_sites(stations: DataFrame, link_km: float = SITE_LINK_KM) -> DataFrame:
    """Cluster stations transitively within `link_km` into sites, identified by their minimum id.

    All locations in a cell with a diagonal under `link_km` are connected, so cells serve as graph
    nodes. Coordinates are whole arcseconds, which bounds the number of distinct locations per cell.
    """
    if link_km < 2 * geo.FINEST_CELL_KM:
        raise ValueError(f"link_km must be at least {2 * geo.FINEST_CELL_KM:.3f}")
    point = F.col("point")
    join_cell_km = F.lit(2 * link_km)
    node = geo.get_cell_id(point, F.lit(0.999 * link_km / math.sqrt(3)))
    station_nodes = checkpoint(
        _get_station_locations(stations).withColumn("node", node)
    )
    locations = station_nodes.filter(F.col("place").isNotNull()).drop("id").distinct()
    covering_cell = F.explode(
        geo.get_covering_cells(point, F.lit(link_km), join_cell_km)
    )
    queries = locations.select("place", "node", covering_cell).toDF(
        "place", "a", "cell"
    )
    candidates = locations.select(
        "place", "node", geo.get_cell_id(point, join_cell_km)
    ).toDF("other", "b", "cell")
    edges = queries.join(candidates, "cell").filter(
        (F.col("a") < F.col("b"))
        & (geo.distance_km(F.col("place"), F.col("other")) <= link_km)
    )
    components = connected_components(edges.select("a", "b").distinct())
    # A station without coordinates is its own site. The struct keeps nulls out of the join key.
    site = F.struct(
        F.coalesce("component", "node"), F.when(F.col("node").isNull(), F.col("id"))
    )
    labelled = skewed_join(station_nodes, components, "node", how="left").select(
        "id", site.alias("site")
    )
    sites = labelled.groupBy("site").agg(
        F.min("id").alias("site_id"), F.count("*").alias("n_stations")
    )
    return skewed_join(labelled, sites, "site").drop("site")


def fill_missing_temperatures(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Impute `tmed` for gaps within each station's time series from its nearest neighbours.

    Donor values are corrected for altitude and weighted by inverse squared distance, with the
    distance clamped to a minimum of 1 km.
    """
    observed = daily.filter(F.col("tmed").isNotNull()).select("base", "fecha", "tmed")
    next_day = F.lead("fecha").over(Window.partitionBy("base").orderBy("fecha"))
    gaps = (
        observed.withColumn("n_missing", F.datediff(next_day, "fecha") - 1)
        .filter(F.col("n_missing") > 0)
        .withColumn("offset", F.explode(F.sequence(F.lit(1), "n_missing")))
        .select("base", F.date_add("fecha", F.col("offset")).alias("fecha"))
    )
    altitudes = stations.select("id", "altitud")
    altitude_diff = F.coalesce(F.col("donor_altitud") - F.col("altitud"), F.lit(0.0))
    pairs = nearest_stations(stations).withColumnRenamed("neighbour_id", "donor")
    donors = (
        skewed_join(pairs, altitudes.toDF("donor", "donor_altitud"), "donor")
        .join(altitudes, "id")
        .select(
            F.col("id").alias("base"),
            "donor",
            (LAPSE_DEGREES_PER_METRE * altitude_diff).alias("correction"),
            F.pow(F.greatest("distance_km", F.lit(1.0)), -2).alias("weight"),
        )
    )
    weight = F.when(F.col("tmed").isNotNull(), F.col("weight"))
    estimate = F.sum(weight * (F.col("tmed") + F.col("correction"))) / F.sum(weight)
    return (
        gaps.join(donors, "base", "left")
        .join(observed.withColumnRenamed("base", "donor"), ["donor", "fecha"], "left")
        .groupBy("base", "fecha")
        .agg(
            F.count("tmed").cast("int").alias("n_donors"),
            estimate.alias("tmed_estimate"),
        )
    )
