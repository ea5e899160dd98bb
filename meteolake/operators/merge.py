"""Deduplication and merge operations for keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.rows import row_hash
from meteolake.schemas import ARRIVAL

# Optional ordering column that overrides arrival order during deduplication.
PRECEDENCE = "precedence"


class KeyViolationError(ValueError):
    """Raised when rows for a keyed table contain a duplicate key or a null key column."""


def top_n_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first `n` rows for each key, ranked by `order_by`.

    Spark plans this as a window group limit before and after the shuffle: each map task emits at
    most `n` rows per key, so even a heavily skewed key does not overload a task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") <= n)
        .drop("_place")
    )


def _get_order_column(rows: DataFrame) -> str:
    return PRECEDENCE if PRECEDENCE in rows.columns else ARRIVAL


def newest(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping one copy of the entire row that arrived last."""
    return top_n_per_key(rows, key, [F.desc(_get_order_column(rows))])


def oldest(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping one copy of the entire row that arrived first."""
    return top_n_per_key(rows, key, [F.asc(_get_order_column(rows))])


def deduplicate_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row per key deterministically: by arrival if present, else by all columns."""
    return (
        oldest(rows, key)
        if ARRIVAL in rows.columns
        else top_n_per_key(rows, key, rows.columns)
    )


def require_unique_keys(rows: DataFrame, key: Sequence[str]) -> None:
    """Raise `KeyViolationError` with an example if any key is duplicated or contains a null."""
    is_invalid = F.col("count") > 1
    for name in key:
        is_invalid |= F.col(name).isNull()
    violation = rows.groupBy(*key).count().filter(is_invalid).first()
    if violation is not None:
        raise KeyViolationError(f"repeated or null key: {violation.asDict()}")


def upsert_replace(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert `batch` into `target`, replacing entire rows. Nulls overwrite existing values."""
    return filter_new_rows(batch, target, key).unionByName(batch)


def filter_new_rows(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the target."""
    return batch.join(target.select(*key), list(key), "left_anti")


def insert_new(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Append one batch row per new key to the target, or all batch rows if `key` is empty."""
    return target.unionByName(
        filter_new_rows(target, deduplicate_by_key(batch, key), key) if key else batch
    )


def compare_with_stored(
    batch: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    *,
    new: str = "inserted",
    same: str = "unchanged",
    different: str = "updated",
) -> DataFrame:
    """Add a change `status` by comparing each batch row with the stored row for the same key.

    All non-key columns of the stored table are compared using a null-safe row hash.
    """
    value_hash = row_hash(
        F.col(name).cast(dtype) for name, dtype in stored.dtypes if name not in key
    )
    stored_hashes = stored.select(*key, value_hash.alias("_stored"))
    status = (
        F.when(F.col("_stored").isNull(), new)
        .when(F.col("_stored").eqNullSafe(value_hash), same)
        .otherwise(different)
    )
    return batch.join(stored_hashes, list(key), "left").select(
        *batch.columns, status.alias("status")
    )
