"""Deduplicate rows and partition them for writing in a single shuffle."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.schemas import TableSpec

_SLICE = "_slice"
_FEWEST_ROWS, _MOST_ROWS = 50_000, 500_000

# Number of location hash buckets, and the multiple of the mean bucket size that indicates skew.
_LOTS, _CROWDED = 1024, 4


def deduplicate_in_slices(
    rows: DataFrame,
    table: TableSpec,
    place: str,
    deduplicate: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Return `deduplicate(rows, table.key)`, partitioned for writing without another shuffle.

    Small table partitions share a task. Large ones are split into slices by hashing the key column
    `place`, so the task count scales with the row count. If one location has enough duplicates to
    overload its task, the rows are deduplicated in an extra pass first.
    """
    partition = table.partition_by().cast("string")
    location_hash = F.xxhash64(place)
    bucket_counts = rows.groupBy(
        partition.alias("name"), F.pmod(location_hash, _LOTS)
    ).count()
    # Safe to collect: partitions are date ranges, so there are few regardless of the row count.
    partition_stats = (
        bucket_counts.groupBy("name").agg(F.sum("count"), F.max("count")).collect()
    )
    if any(
        max_count > max(_MOST_ROWS, _CROWDED * n_rows / _LOTS)
        for _, n_rows, max_count in partition_stats
    ):
        rows = deduplicate(rows, table.key)
    rows_per_core = (
        sum(stats[1] for stats in partition_stats)
        // rows.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_slice = min(max(rows_per_core, _FEWEST_ROWS), _MOST_ROWS)
    slice_ranges = {}
    row_offset = 0
    for name, n_rows, _ in sorted(
        partition_stats, key=lambda stats: (-stats[1], stats[0])
    ):
        slice_ranges[name] = row_offset // rows_per_slice, ceil(n_rows / rows_per_slice)
        row_offset += n_rows
    slice_range = F.from_json(
        F.lit(json.dumps(slice_ranges)), "map<string,array<int>>"
    )[partition]
    sliced_df = rows.withColumn(
        _SLICE, (slice_range[0] + F.pmod(location_hash, slice_range[1])).cast("int")
    )
    n_tasks = max(map(sum, slice_ranges.values()), default=1)
    return deduplicate(
        sliced_df.repartitionById(n_tasks, _SLICE), [_SLICE, *table.key]
    ).drop(_SLICE)
