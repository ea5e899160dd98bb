"""Row-level column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def arrival(
    landed_at: Column, source_id: Column, position: Column | None = None
) -> Column:
    """Build the sort key that orders records by arrival. See `schemas.ARRIVAL`."""
    position_col = F.lit(0) if position is None else position
    return F.named_struct(
        *(F.lit("landed_at"), landed_at),
        *(F.lit("source_id"), source_id.cast("bigint")),
        *(F.lit("position"), position_col.cast("bigint")),
    )


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def row_hash(columns: Iterable[Column | str]) -> Column:
    """Compute a 64-bit row hash for detecting changes between versions of the same key.

    Spark's hash skips nulls, so each value is paired with a null flag to preserve its position.
    """
    return F.xxhash64(
        F.lit(0), *(part for column in columns for part in (F.isnull(column), column))
    )


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not recompute it.

    Catalyst inlines a projected expression into each predicate it pushes below the projection.
    It does not do so for the output of a generator.
    """
    return F.explode(F.array(expr))
