"""Weighted rendezvous hashing (Thaler and Ravishankar 1998; Schindelhauer and Schomaker 2005)."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.llm.documents import unique_column_name
from meteolake.operators.sequences import (
    HOT_KEY_ROWS,
    has_hot_key,
    with_row_number_and_next,
)
from meteolake.runtime import checkpoint_to_parquet

_BUCKETS_PER_SHARD = 2048


def equal_weights(n_shards: int) -> dict[int, float]:
    return dict.fromkeys(range(n_shards), 1.0)


def rendezvous_shard(key: str, weights: Mapping[int, float]) -> Column:
    """Return the highest-scoring shard for the key. Shards get keys in proportion to their weight.

    A score depends only on the key cast to string and on the shard's id and weight. Adding a shard
    or raising its weight therefore only moves rows into that shard, and removing a shard only moves
    its own rows. Null is treated like any other key, and ties go to the higher shard id.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and every weight must be positive and finite"
        )

    def score_shard(shard: int, weight: float) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(F.col(key).cast("string"), F.lit(shard)), 12
        )
        uniform = (hash_bits + 0.5) / float(2**52)
        return F.struct(
            (-float(weight) / F.log(uniform)).alias("bid"), F.lit(shard).alias("shard")
        )

    return F.array_max(F.array(*(score_shard(*entry) for entry in weights.items())))[
        "shard"
    ]


def _assign_slots_by_bucket(
    placed: DataFrame, bucket: str, order: Sequence[str]
) -> DataFrame:
    """Number rows per bucket, offset by a prefix sum over each shard's fixed number of buckets."""
    offset_col = unique_column_name(placed, "first_slot")
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy(bucket)) - F.col(
        "count"
    )
    bucket_offsets = (
        placed.groupBy("shard", bucket)
        .count()
        .select("shard", bucket, offset.alias(offset_col))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", bucket).orderBy(*order)
    )
    with_offsets = placed.join(bucket_offsets, ["shard", bucket]).select(
        placed["*"], offset_col
    )
    return with_offsets.withColumn("slot", F.col(offset_col) + row_number - 1).drop(
        offset_col
    )


def _assign_slots_by_range(
    placed: DataFrame, bucket: str, order: Sequence[str]
) -> DataFrame:
    """Assign the same slots using ranges that can split hot keys. Materializes the rows twice."""
    sort_key = F.struct(
        F.struct(bucket, *order), F.monotonically_increasing_id()
    ).alias("rank")
    keyed = checkpoint_to_parquet(
        placed.select("shard", sort_key, F.struct("*").alias("given"))
    )
    numbered = with_row_number_and_next(keyed, ["shard"], "rank", split_keys=True)
    row = F.col("given").withField("slot", F.col("place") - 1)
    return numbered.select(row.alias("row")).select("row.*")


def assign_shards(
    df: DataFrame,
    weights: Mapping[int, float],
    key: str = "doc_id",
    then_by: Sequence[str] = (),
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of `key` and `then_by`, which gives each shard a deterministic
    pseudorandom training order. Rows that tie on those columns get adjacent slots in any order.

    Tasks number hash buckets rather than whole shards. If more than about `hot_rows` rows tie,
    their bucket is split further, with the same result. `df` is scanned up to three times.
    """
    bucket = unique_column_name(df, "bucket")
    order = [key, *then_by]
    sharded = df.withColumns(
        {
            "shard": rendezvous_shard(key, weights),
            bucket: F.pmod(F.xxhash64(*order), F.lit(_BUCKETS_PER_SHARD)),
        }
    )
    assign_slots = (
        _assign_slots_by_range
        if has_hot_key(df, order, hot_rows)
        else _assign_slots_by_bucket
    )
    return assign_slots(sharded, bucket, order).drop(bucket)
