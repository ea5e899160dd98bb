"""Detect and correct shifts in temperature series caused by relocations and instrument changes.

Neighbouring stations share weather and climate trends, but not these shifts. Each station is
therefore compared with its neighbours, and change points in the difference series are found with
the standard normal homogeneity test (Alexandersson, 1986), applied recursively to each segment.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.analytics.neighbours import nearest_stations
from meteolake.operators.merge import top_n_per_key
from meteolake.runtime import checkpoint

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_SERIES_MONTHS = 120
NUM_REFERENCE_NEIGHBOURS = 8

# The median needs at least three neighbours to be robust to a shift in one of them.
_MIN_NEIGHBOURS = 3
_MIN_SEGMENT_MONTHS = 24
_ERA_YEARS = 5
_MIN_JUMP_DEGREES = 0.3
# About twice the 99% critical value for independent months, since differences are autocorrelated.
_CRITICAL_VALUE = 25.0


def _detect_change_points(differences: np.ndarray) -> list[int]:
    """Return the indexes at which the mean shifts, using binary segmentation."""
    n = len(differences)
    if n < 2 * _MIN_SEGMENT_MONTHS:
        return []
    candidate_splits = np.arange(_MIN_SEGMENT_MONTHS, n - _MIN_SEGMENT_MONTHS + 1)
    cusum = np.cumsum(differences - differences.mean())[candidate_splits - 1]
    mean_shifts = cusum * n / (candidate_splits * (n - candidate_splits))
    best_index = np.argmax(cusum * mean_shifts)
    is_significant = (
        cusum[best_index] * mean_shifts[best_index]
        > _CRITICAL_VALUE * differences.var()
    )
    if not is_significant or abs(mean_shifts[best_index]) < _MIN_JUMP_DEGREES:
        return []
    change_point = int(candidate_splits[best_index])
    right_change_points = (
        change_point + index
        for index in _detect_change_points(differences[change_point:])
    )
    return [
        *_detect_change_points(differences[:change_point]),
        change_point,
        *right_change_points,
    ]


def _compute_adjustments(differences: np.ndarray) -> np.ndarray:
    """Return monthly offsets that align each segment's mean with the latest. NaNs are allowed."""
    valid_indexes = np.flatnonzero(np.isfinite(differences))
    change_points = _detect_change_points(differences[valid_indexes])
    if not change_points:
        return np.zeros(len(differences))
    segment_means = np.array(
        [
            segment.mean()
            for segment in np.split(differences[valid_indexes], change_points)
        ]
    )
    segment_ids = np.searchsorted(
        valid_indexes[change_points], np.arange(len(differences)), side="right"
    )
    return np.round(segment_means[-1] - segment_means[segment_ids], 2)


def _compute_batch_adjustments(series: pd.Series) -> pd.Series:
    return series.map(
        lambda differences: _compute_adjustments(np.asarray(differences, float))
    )


def _find_neighbours_by_era(anomalies: DataFrame, stations: DataFrame) -> DataFrame:
    """Pair each `base` with its nearest active neighbours in every era in which it reports."""
    era = F.floor(F.year("fecha") / _ERA_YEARS).alias("era")
    era_counts = anomalies.groupBy(F.col("base").alias("id"), era).count()
    active_stations = stations.join(
        era_counts.where(F.col("count") >= _MIN_SEGMENT_MONTHS), "id"
    )
    pairs = nearest_stations(active_stations, NUM_REFERENCE_NEIGHBOURS, network="era")
    return pairs.select(
        F.col("id").alias("base"), "neighbour_id", "distance_km"
    ).distinct()


def _compute_neighbour_differences(
    anomalies: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute each station-month's median anomaly `difference` from its `n_neighbours`."""
    neighbour_anomalies = anomalies.select("base", "fecha", "anomaly").toDF(
        "neighbour_id", "fecha", "theirs"
    )
    # Mean-centre each pair so a neighbour opening or closing is not mistaken for a change point.
    pair_window = Window.partitionBy("base", "neighbour_id")
    difference = F.col("anomaly") - F.col("theirs")
    pair_differences = (
        anomalies.join(_find_neighbours_by_era(anomalies, stations), "base")
        .join(neighbour_anomalies, ["neighbour_id", "fecha"])
        .withColumns(
            {
                "gap": difference - F.avg(difference).over(pair_window),
                "overlap": F.count("*").over(pair_window),
            }
        )
        .where(F.col("overlap") >= 2 * _MIN_SEGMENT_MONTHS)
    )
    return (
        top_n_per_key(
            pair_differences,
            ["base", "fecha"],
            ["distance_km", "neighbour_id"],
            NUM_REFERENCE_NEIGHBOURS,
        )
        .groupBy("base", "fecha")
        .agg(
            F.count("*").cast("int").alias("n_neighbours"),
            F.when(F.count("*") >= _MIN_NEIGHBOURS, F.median("gap")).alias(
                "difference"
            ),
        )
    )


def homogenize_station_series(
    monthly: DataFrame, stations: DataFrame, min_months: int = MIN_SERIES_MONTHS
) -> DataFrame:
    """Adjust each `tm_mes` series of at least `min_months` to the station's current conditions.

    `n_neighbours` counts the other qualifying series a month was compared with. `is_break` marks
    the first month after a shift, and is null where there is too little neighbour data to test.
    """
    month_window = Window.partitionBy("base", F.month("fecha"))
    anomalies = checkpoint(
        monthly.where(F.col("tm_mes").isNotNull())
        .withColumn("n_months", F.count("*").over(Window.partitionBy("base")))
        .where(F.col("n_months") >= min_months)
        .withColumn("anomaly", F.col("tm_mes") - F.avg("tm_mes").over(month_window))
        .select("base", "fecha", "tm_mes", "anomaly")
    )
    month_struct = F.struct("fecha", "tm_mes", "n_neighbours", "difference")
    adjustments_udf = F.pandas_udf(_compute_batch_adjustments, "array<double>")
    adjustment = F.col("adjustment")
    station_window = Window.partitionBy("base")
    difference = F.col("month.difference")
    previous_adjustment = F.coalesce(
        F.lag(adjustment).over(station_window.orderBy("month.fecha")), adjustment
    )
    n_compared = F.count(difference).over(station_window)
    is_tested = difference.isNotNull() & (n_compared >= 2 * _MIN_SEGMENT_MONTHS)
    return (
        anomalies.join(
            _compute_neighbour_differences(anomalies, stations),
            ["base", "fecha"],
            "left",
        )
        .groupBy("base")
        .agg(F.sort_array(F.collect_list(month_struct)).alias("month"))
        .withColumn("adjustment", adjustments_udf("month.difference"))
        .select("base", F.inline(F.arrays_zip("month", "adjustment")))
        .select(
            "base",
            "month.fecha",
            "month.tm_mes",
            F.coalesce("month.n_neighbours", F.lit(0)).alias("n_neighbours"),
            F.when(is_tested, previous_adjustment != adjustment).alias("is_break"),
            adjustment,
            (F.col("month.tm_mes") + adjustment).alias("tm_mes_adjusted"),
        )
    )
