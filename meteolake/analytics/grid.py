"""Daily weather on a regular grid, interpolated from the stations around each node."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions import geo
from meteolake.operators.cleaning import drop_empty_records

GRID_MEASURES = ("tmax", "tmed", "tmin", "prec")
NODES_PER_DEGREE = 4
SEARCH_RADIUS_KM = 30.0
# Closer to a pole, a station's search radius could cover grid nodes at every longitude.
_MAX_LATITUDE = 89


def _explode_grid_indexes(centre_deg: Column, radius_deg: Column | float) -> Column:
    min_index, max_index = (
        F.round((centre_deg + sign * radius_deg) * NODES_PER_DEGREE) for sign in (-1, 1)
    )
    return F.explode(F.sequence(min_index.cast("int"), max_index.cast("int")))


def find_grid_nodes_in_radius(stations: DataFrame) -> DataFrame:
    """Compute the grid nodes within the search radius of each `base` from its coordinates."""
    lat = F.col("latitud")
    lon = F.col("longitud")
    angular_radius = SEARCH_RADIUS_KM / geo.EARTH_RADIUS_KM
    lon_radius_deg = F.degrees(F.asin(math.sin(angular_radius) / F.cos(F.radians(lat))))
    node = F.struct(
        (F.col("lat_index") / NODES_PER_DEGREE).alias("latitud"),
        (F.col("lon_index") / NODES_PER_DEGREE).alias("longitud"),
    )
    antimeridian_index = 180 * NODES_PER_DEGREE
    return (
        stations.filter(F.abs(lat) <= _MAX_LATITUDE)
        .withColumn(
            "lat_index", _explode_grid_indexes(lat, math.degrees(angular_radius))
        )
        .withColumn("lon_index", _explode_grid_indexes(lon, lon_radius_deg))
        .select(
            F.col("id").alias("base"),
            "lat_index",
            (
                antimeridian_index
                - F.pmod(
                    antimeridian_index - F.col("lon_index"), 2 * antimeridian_index
                )
            ).alias("lon_index"),
            geo.distance_km(F.struct(lat, lon), node).alias("distance_km"),
        )
        .filter(F.col("distance_km") <= SEARCH_RADIUS_KM)
    )


def grid_daily_weather(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Interpolate daily node values by inverse distance weighting (power 2, 1 km minimum)."""
    weight = F.pow(F.greatest("distance_km", F.lit(1.0)), -2)
    weighted_means = (
        (F.sum(weight * F.col(name)) / F.sum(F.when(F.isnotnull(name), weight))).alias(
            name
        )
        for name in GRID_MEASURES
    )
    return (
        drop_empty_records(daily, (), GRID_MEASURES)
        .join(find_grid_nodes_in_radius(stations), "base")
        .groupBy("lat_index", "lon_index", "fecha")
        .agg(
            F.count("*").alias("n_donors"),
            F.min("distance_km").alias("nearest_km"),
            *weighted_means,
        )
    )
