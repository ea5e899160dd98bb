"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.operators.joins import skewed_join
from meteolake.runtime import checkpoint_to_parquet


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each `node` to the minimum among itself and its neighbours.

    Odd iterations compare hashes, which shortens chains. Even iterations compare node ids, which
    collapses a star centred on its minimum node in one pass.
    """
    endpoints = (
        F.struct(
            F.xxhash64(F.lit(iteration), endpoint) if iteration % 2 else F.lit(0),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = skewed_join(
            edges, leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint
        )
    leader_columns = ("leader_a", "leader_b")
    contracted_edges = edges.select(
        F.least(*leader_columns).alias("a"), F.greatest(*leader_columns).alias("b")
    )
    return contracted_edges.filter(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the undirected edge list `a`, `b` with its `component` representative.

    Each iteration merges every node into a neighbour, and two iterations shrink the graph by a
    constant factor for any topology. Even a long chain converges in O(log n) iterations.
    """
    edges = checkpoint_to_parquet(edges.select("a", "b"))
    leader_mappings = [_find_min_neighbours(edges, 0)]
    while not (
        edges := checkpoint_to_parquet(_contract_edges(edges, leader_mappings[-1]))
    ).isEmpty():
        leader_mappings.append(_find_min_neighbours(edges, len(leader_mappings)))
    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        parent_labels = labels.toDF("component", "merged_into")
        labels = skewed_join(leaders, parent_labels, "component", how="left").select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return labels
