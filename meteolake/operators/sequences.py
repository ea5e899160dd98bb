"""Window operations: runs of consecutive days, and skew-tolerant lag, lead and row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.operators.merge import top_n_per_key
from meteolake.runtime import checkpoint, get_target_parallelism

HOT_KEY_ROWS = 1_000_000
_PROBE_BUCKETS = 4096
# Ranges are hash-partitioned across tasks, so each task needs several to balance the load.
_RANGES_PER_TASK = 8


def group_consecutive_days(
    days: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group consecutive `fecha` dates per key into runs with `first_day`, `last_day` and `n_days`.

    Each key has one row per day, so window partition size is bounded by the date range.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy("fecha"))
    return (
        days.withColumn("_run", F.date_sub("fecha", row_number))
        .groupBy(*key, "_run")
        .agg(
            F.min("fecha").alias("first_day"),
            F.max("fecha").alias("last_day"),
            F.count("*").cast("int").alias("n_days"),
            *aggregates,
        )
        .drop("_run")
    )


def has_hot_key(df: DataFrame, key: Sequence[str], limit: int = HOT_KEY_ROWS) -> bool:
    """Estimate whether any key has more than `limit` rows. Use only to choose an execution plan.

    Counting by hash bucket shuffles very little data, and a hot key shows up as an oversized bucket.
    """
    bucket_counts = df.groupBy(F.pmod(F.xxhash64(*key), _PROBE_BUCKETS)).count()
    (excess,) = bucket_counts.agg(
        F.max("count") - F.sum("count") / _PROBE_BUCKETS
    ).first()
    return (excess or 0) > limit


def _assign_range_ids(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Range-partition the rows into similarly sized partitions and add the id as `_range`."""
    n_ranges = _RANGES_PER_TASK * get_target_parallelism(df.sparkSession)
    partitioned_df = df.repartitionByRange(n_ranges, *key, order_by)
    return partitioned_df.withColumn("_range", F.spark_partition_id())


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    order_by: str,
    values: Sequence[str],
    split_keys: bool,
) -> DataFrame:
    """Add `previous`: the preceding row's `order_by` and `values`, or null for a key's first row.

    Rows are deduplicated on `key` and `order_by`. With `split_keys`, hot keys are split across
    tasks: the lag is computed within range partitions, and only the first and last row of each
    range are brought together to fill in the boundaries. This gives the same result at the cost
    of three extra shuffles.
    """
    current = F.struct(order_by, *values)
    previous = F.col("previous")
    if not split_keys:
        key_window = Window.partitionBy(*key).orderBy(order_by)
        lagged_df = df.withColumn("previous", F.lag(current).over(key_window))
        return lagged_df.filter(~previous[order_by].eqNullSafe(F.col(order_by)))
    range_window = Window.partitionBy(*key, "_range").orderBy(order_by)
    cross_range_window = Window.partitionBy(*key, "_inner_range").orderBy(order_by)
    is_interior = previous.isNotNull() & F.lead(order_by).over(range_window).isNotNull()
    return (
        _assign_range_ids(
            top_n_per_key(df, [*key, order_by], [order_by]), key, order_by
        )
        .withColumn("previous", F.lag(current).over(range_window))
        .withColumn("_inner_range", F.when(is_interior, F.col("_range")))
        .withColumn(
            "previous", F.coalesce(previous, F.lag(current).over(cross_range_window))
        )
        .drop("_range", "_inner_range")
    )


def with_row_number_and_next(
    df: DataFrame, key: Sequence[str], order_by: str, split_keys: bool
) -> DataFrame:
    """Add `place` (1-based row number per key) and `next` (the next row's `order_by`, or null).

    Rows must be unique on `key` and `order_by`, with no nulls in those columns. With `split_keys`,
    rows are numbered within range partitions, and only each range's row count and first value are
    combined across ranges.
    """
    if not split_keys:
        key_window = Window.partitionBy(*key).orderBy(order_by)
        row_number = F.row_number().over(key_window)
        next_value = F.lead(order_by).over(key_window)
        return df.withColumns({"place": row_number, "next": next_value})
    partitioned_df = checkpoint(_assign_range_ids(df, key, order_by))
    range_key = [*key, "_range"]
    cross_range_window = Window.partitionBy(*key).orderBy("_range")
    range_stats = partitioned_df.groupBy(*range_key).agg(
        F.count("*").alias("_size"), F.min(order_by).alias(order_by)
    )
    range_boundaries = range_stats.select(
        *range_key,
        (F.sum("_size").over(cross_range_window) - F.col("_size")).alias("_before"),
        F.lead(order_by).over(cross_range_window).alias("_beyond"),
    )
    row_number = F.col("_before") + F.col("place")
    next_value = F.coalesce("next", "_beyond")
    return (
        with_row_number_and_next(partitioned_df, range_key, order_by, split_keys=False)
        .join(range_boundaries, range_key)
        .withColumns({"place": row_number, "next": next_value})
        .drop("_range", "_before", "_beyond")
    )
