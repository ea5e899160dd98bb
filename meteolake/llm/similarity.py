"""Self-join documents on the Jaccard similarity of their word n-grams, using an LSH forest.

1. Documents with equal shingle sets collapse into one weighted node, so duplicates add no work.
2. The forest's tries are split at their shortest prefix into subtries, which Spark groups by.
3. Subtries with the same minimum node form a neighbourhood. A text is shuffled once per
   neighbourhood rather than once per tree, and only if it shares a subtrie with another text.
4. In skewed neighbourhoods, `crowds` resolves the texts that are provably isolated or provably form
   a clique. The remaining pairs are split into bounded tiles and distributed across the cluster.
5. Each task searches a tile's tries and verifies the candidate pairs (`LSHForest.links`). It
   returns link counts and a spanning forest, so pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm import crowds
from meteolake.llm.documents import (
    as_bytes,
    apply_text_udf,
    document_key,
    unique_column_name,
    text_or_empty,
)
from meteolake.llm.forest import LSHForest, shingle_sets
from meteolake.operators.components import connected_components
from meteolake.operators.joins import skewed_join
from meteolake.runtime import empty_dataframe, checkpoint_to_parquet

BLOCK_BYTES = 2**21
# Minimum size counted for each text, which bounds the number of texts per tile.
_MIN_LOAD_BYTES = 2**12
# Above this many blocks, counting a neighbourhood's shingles is cheaper than tiling all of it.
_SKEWED_GROUP_BLOCKS = 16
_LINK_SCHEMA = "node long, root long, n_links long"


def _compute_signatures(
    documents: DataFrame, forest: LSHForest, block_bytes: int
) -> DataFrame:
    """Return each row's `identity`, `load`, `shingles` digest and `subtries`."""

    def compute_batch_signatures(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(as_bytes(texts), forest.shingle_words)
        digests = [sha256(shingles).digest()[:16] for shingles in sets]
        offsets = np.arange(len(sets) + 1) * forest.n_trees
        subtries = pa.ListArray.from_arrays(offsets, forest.subtries(sets).ravel())
        return pa.StructArray.from_arrays([digests, subtries], ["shingles", "subtries"])

    signature = apply_text_udf(
        compute_batch_signatures, "struct<shingles: binary, subtries: array<long>>"
    )
    # Texts are never split, so cap each text's load at one block regardless of its length.
    n_bytes = F.least(F.octet_length(text_or_empty()), F.lit(block_bytes))
    load = F.greatest(n_bytes, F.lit(_MIN_LOAD_BYTES))
    signatures = documents.select(document_key(), load, signature).toDF(
        "identity", "load", "signature"
    )
    return signatures.select("identity", "load", "signature.*")


def _deduplicate_signatures(signed: DataFrame) -> DataFrame:
    """Keep the lowest-keyed row per shingle set, adding a `node` id and a `copies` count."""
    representative = F.min(F.struct("identity", "load", "subtries")).alias("least")
    nodes = signed.groupBy("shingles").agg(representative, F.count("*").alias("copies"))
    node_id = F.monotonically_increasing_id().alias("node")
    return nodes.select(node_id, "shingles", "copies", "least.*")


def _build_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Group nodes by the `leader` of each shared subtrie, with a bitmask of the matching `trees`."""
    entries = nodes.select("node", F.posexplode("subtries").alias("tree", "subtrie"))
    sizes = entries.groupBy("subtrie").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    members = skewed_join(entries, sizes.filter(F.col("n") > 1), "subtrie")
    members = members.groupBy("leader", "node").agg(
        F.expr("bit_or(1L << tree)").alias("trees")
    )
    return members.join(nodes.select("node", "identity", "load", "copies"), "node")


def _resolve_skewed_groups(
    texts: DataFrame, members: DataFrame, forest: LSHForest, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the members that may have links, with their `clique` if any, and the clique links."""
    sizes = members.groupBy("leader").agg(F.sum("load"), F.count("*"))
    sizes = sizes.toDF("leader", "load", "crowd_size")
    skewed_groups = sizes.filter(
        F.col("load") > _SKEWED_GROUP_BLOCKS * block_bytes
    ).drop("load")
    if skewed_groups.isEmpty():
        no_clique = F.lit(None).cast("long")
        return members.withColumn("clique", no_clique), empty_dataframe(
            members.sparkSession, _LINK_SCHEMA
        )
    with_sizes = skewed_join(members, skewed_groups, "leader", how="left")
    is_skewed = F.col("crowd_size").isNotNull()
    largest_group = F.max(F.struct("crowd_size", F.col("leader").alias("crowd"))).alias(
        "largest"
    )
    node_groups = (
        with_sizes.filter(is_skewed)
        .groupBy("node", "identity", "copies")
        .agg(largest_group)
    )
    skewed_texts = texts.join(node_groups, "identity").dropDuplicates(["node"])
    shingles = crowds.shingle_set(forest.shingle_words).alias("set")
    sets = checkpoint_to_parquet(
        skewed_texts.select("node", "copies", "largest.*", shingles)
    )
    isolated_nodes = crowds.find_isolated_nodes(sets, forest.threshold).toDF("loner")
    cliques = checkpoint_to_parquet(crowds.find_cliques(sets, forest.threshold))
    candidates = with_sizes.join(
        isolated_nodes, is_skewed & (F.col("node") == F.col("loner")), "anti"
    )
    candidates = candidates.join(
        cliques.select("node", F.col("root").alias("clique")), "node", "left"
    )
    return checkpoint_to_parquet(candidates.drop("crowd_size")), cliques


def _assign_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each member a `block`, to compare with its neighbourhood's first `n_met` blocks.

    If the largest clique exceeds one block, it gets the last blocks, which need no mutual comparison.
    """
    loads = members.groupBy("leader", "clique").agg(F.sum("load").alias("load"))
    is_large_clique = F.col("clique").isNotNull() & (F.col("load") > block_bytes)
    largest_clique = F.max(F.when(is_large_clique, F.struct("load", "clique")))
    clique_load = F.coalesce(largest_clique["load"], F.lit(0))
    layouts = loads.groupBy("leader").agg(
        largest_clique["clique"].alias("core"),
        F.ceil(clique_load / block_bytes).alias("n_core"),
        F.ceil((F.sum("load") - clique_load) / block_bytes).alias("n_rim"),
    )
    in_clique = F.col("clique") == F.col("core")
    n_clique_blocks = F.col("n_core")
    n_other_blocks = F.col("n_rim")
    key_hash = F.xxhash64("identity")
    return skewed_join(
        members, layouts.filter(n_other_blocks > 0), "leader"
    ).withColumns(
        {
            "block": F.when(
                in_clique, n_other_blocks + F.pmod(key_hash, n_clique_blocks)
            ).otherwise(F.pmod(key_hash, n_other_blocks)),
            "n_met": F.when(in_clique, n_other_blocks).otherwise(
                n_other_blocks + n_clique_blocks
            ),
        }
    )


def _tiles(texts: DataFrame, members: DataFrame, block_bytes: int) -> DataFrame:
    """Return one tile of `members` for each pair of blocks to compare within a neighbourhood."""
    assigned = _assign_blocks(members, block_bytes).join(texts, "identity")
    block = F.col("block")
    replicated = assigned.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_met") - 1))
    )
    sides = (block <= F.col("other")).alias("left"), (block >= F.col("other")).alias(
        "right"
    )
    clique = F.coalesce("clique", "node").alias("clique")
    member = F.struct(block, "node", "copies", clique, "trees", *sides, "text")
    tiles = replicated.groupBy(
        "leader", F.least(block, "other"), F.greatest(block, "other")
    )
    return tiles.agg(F.sort_array(F.collect_set(member)).alias("members")).select(
        "members"
    )


def _find_component_roots(nodes: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Return the minimum id in each node's connected component. `links` holds pairs of indexes."""
    roots = nodes.copy()
    src, dst = links.T
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        np.minimum.at(roots, dst, roots[src])
    return roots


def _search_tiles(
    forest: LSHForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = []
        for tile in batch.column(0):
            node, copies, clique, trees, left, right = (
                tile.values.field(name).to_numpy(zero_copy_only=False)
                for name in ("node", "copies", "clique", "trees", "left", "right")
            )
            sets = shingle_sets(
                as_bytes(tile.values.field("text")), forest.shingle_words
            )
            links = forest.links(
                sets, np.flatnonzero(left), np.flatnonzero(right), trees
            )
            links = links[clique[links[:, 0]] != clique[links[:, 1]]]
            n_links = np.bincount(
                links.ravel(), copies[links[:, ::-1]].ravel(), len(node)
            )
            columns = np.array(
                [node, _find_component_roots(node, links), n_links.astype(np.int64)]
            )
            results.append(columns[:, n_links > 0])
        yield pa.record_batch(list(np.hstack(results)), ["node", "root", "n_links"])


def jaccard_join(
    documents: DataFrame,
    forest: LSHForest = LSHForest(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `identity`, `class_id`, `class_size`, `n_links` and `is_first`.

    Two rows are linked if the similarity of their shingle sets meets the forest's threshold, and
    each connected component is a class. `class_id` is the minimum id in the class, and `is_first`
    flags that document; if several texts share the id, a hash breaks the tie. Duplicate texts and
    rows are linked to each other. See `shingle_sets` for short texts; null and empty texts form one
    class.

    Every link is verified exactly, and results are not capped. Duplicates and close variants of a
    text take linear time. Each less similar variant is compared with its whole group, and that work
    is split into tiles of about twice `block_bytes`.
    """
    signatures = checkpoint_to_parquet(
        _compute_signatures(documents, forest, block_bytes)
    )
    nodes = checkpoint_to_parquet(_deduplicate_signatures(signatures))
    texts = documents.select(
        document_key().alias("identity"), text_or_empty().alias("text")
    )
    members = checkpoint_to_parquet(_build_neighbourhoods(nodes))
    members, clique_links = _resolve_skewed_groups(texts, members, forest, block_bytes)
    tile_links = _tiles(texts, members, block_bytes).mapInArrow(
        partial(_search_tiles, forest), _LINK_SCHEMA
    )
    links = checkpoint_to_parquet(tile_links).union(clique_links)
    components = connected_components(links.select("node", "root").toDF("a", "b"))
    linked_nodes = (
        links.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "node")
    )
    labelled = checkpoint_to_parquet(
        nodes.join(linked_nodes, "node", "left").select(
            "shingles",
            "identity",
            "copies",
            F.coalesce("component", "node").alias("component"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    classes = labelled.groupBy("component").agg(
        F.min("identity").alias("first"), F.sum("copies").alias("class_size")
    )
    classified = skewed_join(labelled.drop("identity"), classes, "component")
    return signatures.join(classified, "shingles").select(
        "identity.doc_id",
        "identity",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        "n_links",
        (F.col("identity") == F.col("first")).alias("is_first"),
    )


def deduplicate_by_class(
    documents: DataFrame, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Keep one unmodified row of the first document in each `jaccard_join` class."""
    key = unique_column_name(documents, "identity")
    canonical_keys = (
        jaccard_join(documents, forest)
        .filter("is_first")
        .select(F.col("identity").alias(key))
    )
    distinct = documents.withColumn(key, document_key()).dropDuplicates([key])
    return distinct.join(canonical_keys, key, "semi").drop(key)
