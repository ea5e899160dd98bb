"""Exact verification of oversized candidate buckets without pairwise comparison.

Two kinds of text can fill an LSH forest bucket (a subtrie) with millions of members. Both are
resolved by counting shingles, in time linear in the bucket size:

- Texts that only share a passage have too many unique shingles to match any other text.
- Near-duplicates of one text lie close to their bucket's centroid. Jaccard distance satisfies the
  triangle inequality, so any two texts within half the distance threshold of the centroid match.

The functions take `sets`, which has one row per `node` with its shingle `set`, its number of
`copies`, its bucket (`crowd`) and that bucket's member count (`crowd_size`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.documents import as_bytes, apply_text_udf
from meteolake.llm.forest import shingle_sets
from meteolake.llm.words import lengths_to_offsets
from meteolake.operators.joins import skewed_join
from meteolake.runtime import checkpoint_to_parquet


def shingle_set(shingle_words: int) -> Column:
    """Return a column with the distinct shingle hashes of `text`."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(as_bytes(texts), shingle_words)
        offsets = lengths_to_offsets(list(map(len, sets)))
        return pa.ListArray.from_arrays(offsets, np.hstack(sets).view(np.int64))

    return apply_text_udf(hash_shingles, "array<long>")


def find_isolated_nodes(sets: DataFrame, threshold: float) -> DataFrame:
    """Return each `node` with too many unique shingles to match any other node in `sets`."""
    with_size = sets.select("node", F.size("set").alias("size"), "set")
    shingles = with_size.select("node", "size", F.explode("set").alias("shingle"))
    # Separate mins are safe as only single-node shingles are kept. A struct min would force a sort.
    node_aggs = F.min("node").alias("node"), F.min("size").alias("size")
    shingle_counts = shingles.groupBy("shingle").agg(
        *node_aggs, F.count("*").alias("n")
    )
    unique_counts = (
        shingle_counts.filter(F.col("n") == 1).groupBy("node", "size").count()
    )
    return unique_counts.filter(
        (F.col("size") - F.col("count")) / F.col("size") < threshold
    ).select("node")


def _compute_centroids(sets: DataFrame) -> DataFrame:
    """Return each bucket's centroid: the shingles present in more than half of its members.

    A centroid is at most twice the bucket's mean set size.
    """
    shingles = sets.select("crowd", "crowd_size", F.explode("set").alias("shingle"))
    shingle_counts = shingles.groupBy("crowd", "crowd_size", "shingle").count()
    majority_shingles = shingle_counts.filter(2 * F.col("count") > F.col("crowd_size"))
    return majority_shingles.groupBy("crowd").agg(
        F.collect_list("shingle").alias("centre")
    )


def find_cliques(sets: DataFrame, threshold: float) -> DataFrame:
    """Find the clique of nodes near each bucket's centroid.

    Returns each `node`, its clique's smallest node as `root`, and its `n_links` within the clique.
    """
    n_common = F.size(F.array_intersect("set", "centre"))
    similarity = n_common / (F.size("set") + F.size("centre") - n_common)
    members = skewed_join(sets, _compute_centroids(sets), "crowd").filter(
        similarity > (1 + threshold) / 2
    )
    members = checkpoint_to_parquet(members.select("crowd", "node", "copies"))
    totals = members.groupBy("crowd").agg(
        F.min("node").alias("root"), F.sum("copies").alias("n_rows")
    )
    n_links = F.col("n_rows") - F.col("copies")
    return skewed_join(members, totals, "crowd").select(
        "node", "root", n_links.alias("n_links")
    )
