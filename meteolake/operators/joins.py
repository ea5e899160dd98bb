"""Lookup joins that handle join key skew on the larger side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.rows import with_pushdown_barrier

_MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Count the rows of a narrow lookup table and add a broadcast hint if it is small enough.

    Without the hint, Spark often determines the size only after shuffling the larger side.
    """
    return F.broadcast(lookup) if lookup.count() <= _MAX_BROADCAST_ROWS else lookup


def skewed_join(
    df: DataFrame, lookup: DataFrame, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with unique keys, allowing hot keys to be split across tasks.

    Spark broadcasts the lookup if it is small enough. Otherwise, adaptive query execution splits
    skewed partitions, but only if both sides come directly from a shuffle. A lookup that was just
    grouped by the join key would skip its shuffle, so the key is rebuilt here as a new column.
    For the same reason, the next step must not group by the join key.
    """
    return df.join(
        lookup.withColumn(join_keys[0], with_pushdown_barrier(F.col(join_keys[0]))),
        list(join_keys),
        how,
    )
