"""Province temperature series adjusted for stations joining or leaving the network.

Each reading is modelled as a month effect plus a station offset (two-way fixed effects).
Eliminating the offsets from the normal equations leaves one equation per month, with terms that
are additive across stations. Stations are therefore pre-aggregated in parallel shards, so the input
to a province's final task scales with the number of months rather than the number of stations.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.operators.rollups import attach_province
from meteolake.runtime import get_target_parallelism

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SHARD_SCHEMA = "provincia string, months array<int>, terms binary"
_SERIES_SCHEMA = "provincia string, fecha date, n_stations long, plain_mean double, adjusted_mean double"

# Sorted months and a matrix with one row per month. The leading columns are sums over the stations
# reporting that month. The rest form a weighted adjacency matrix between months: each entry is the
# sum of 1 / series length over the stations reporting in both.
_NormalEquations = tuple[np.ndarray, np.ndarray]
_N_STATIONS, _TOTAL, _DEVIATION, _WEIGHTED_TOTAL, _LINKS = range(5)


def _build_normal_equations(stations: pa.RecordBatch) -> _NormalEquations:
    lengths = stations["months"].value_lengths().to_numpy()
    months, month_indexes = np.unique(
        stations["months"].flatten().to_numpy(), return_inverse=True
    )
    station_indexes = np.repeat(np.arange(len(lengths)), lengths)
    observed_mask, readings = np.zeros((2, len(lengths), len(months)))
    observed_mask[station_indexes, month_indexes] = 1
    readings[station_indexes, month_indexes] = stations["readings"].flatten().to_numpy()
    weights = observed_mask / lengths[:, None]
    station_means = readings.sum(axis=1) / lengths
    month_totals = readings.sum(axis=0)
    sums = [
        observed_mask.sum(axis=0),
        month_totals,
        month_totals - station_means @ observed_mask,
        (weights * readings).sum(axis=0),
    ]
    return months, np.column_stack([*sums, observed_mask.T @ weights])


def _merge_normal_equations(
    first: _NormalEquations, second: _NormalEquations
) -> _NormalEquations:
    months = np.union1d(first[0], second[0])
    merged_terms = np.zeros((len(months), _LINKS + len(months)))
    for input_months, terms in (first, second):
        row_indexes = np.searchsorted(months, input_months)
        merged_terms[np.ix_(row_indexes, np.r_[:_LINKS, _LINKS + row_indexes])] += terms
    return months, merged_terms


def _find_connected_components(adjacency: np.ndarray) -> Iterator[np.ndarray]:
    """Yield groups of month indexes connected, directly or transitively, by shared stations."""
    unvisited = np.ones(len(adjacency), bool)
    while unvisited.any():
        previously_unvisited = unvisited.copy()
        frontier = [unvisited.argmax()]
        while len(frontier):
            unvisited[frontier] = False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
        yield np.flatnonzero(previously_unvisited & ~unvisited)


def _solve_month_effects(terms: np.ndarray) -> np.ndarray:
    adjacency = terms[:, _LINKS:]
    month_effects = np.empty(len(terms))
    for component in _find_connected_components(adjacency):
        submatrix = adjacency[np.ix_(component, component)]
        sums = terms[component]
        # The month effects are identified only up to a constant. Adding the zero-mean offset
        # constraint, `weights @ month_effects == mean`, to each equation makes the solution unique.
        weights = submatrix.diagonal() / submatrix.trace()
        mean = sums[:, _WEIGHTED_TOTAL].sum() / submatrix.trace()
        coefficients = np.diag(sums[:, _N_STATIONS]) - submatrix + weights
        month_effects[component] = np.linalg.solve(
            coefficients, sums[:, _DEVIATION] + mean
        )
    return month_effects


def _aggregate_shard(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    months, terms = reduce(
        _merge_normal_equations, map(_build_normal_equations, batches)
    )
    yield pa.record_batch(
        {"provincia": [key[0]], "months": [months], "terms": [terms.tobytes()]}
    )


def _deserialize_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[_NormalEquations]:
    for batch in batches:
        for months, terms in zip(batch["months"], batch["terms"]):
            matrix = np.frombuffer(terms.as_py()).reshape(len(months), -1)
            yield months.values.to_numpy(), matrix


def _solve_province(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    months, terms = reduce(_merge_normal_equations, _deserialize_shards(batches))
    yield pa.record_batch(
        {
            "provincia": pa.repeat(key[0], len(months)),
            "fecha": pa.array(months).cast(pa.date32()),
            "n_stations": terms[:, _N_STATIONS].astype(np.int64),
            "plain_mean": terms[:, _TOTAL] / terms[:, _N_STATIONS],
            "adjusted_mean": _solve_month_effects(terms),
        }
    )


def adjusted_province_series(monthly: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the `plain_mean` and fitted `adjusted_mean` of `tm_mes` per province and month."""
    n_shards = max(4, get_target_parallelism(monthly.sparkSession) // 16)
    reading = F.struct(F.unix_date("fecha").alias("month"), "tm_mes")
    station_series = (
        monthly.filter(F.col("tm_mes").isNotNull())
        .groupBy("base")
        .agg(F.collect_list(reading).alias("record"))
    )
    return (
        attach_province(station_series, stations)
        .select(
            "provincia",
            F.pmod(F.xxhash64("base"), n_shards).alias("shard"),
            F.col("record.month").alias("months"),
            F.col("record.tm_mes").alias("readings"),
        )
        .groupBy("provincia", "shard")
        .applyInArrow(_aggregate_shard, _SHARD_SCHEMA)
        .groupBy("provincia")
        .applyInArrow(_solve_province, _SERIES_SCHEMA)
    )
