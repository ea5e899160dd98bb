"""Merkle tree audit of replicated WARC files.

Every replica's tree has the same structure, with nodes identified by their path from the root:

    level 0      a record, hashed with its offset and length
    levels 1, 2  records grouped by start offset into 64 KiB and 8 MiB ranges
    level 3      an archive file
    levels 4, 5  archives grouped by the first five and first two hex digits of their name hash
    level 6      the replica

Each site reads its files once to build its tree. An audit then reads only trees, and compares a
node only if its parent differs.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meteolake.llm.warc import iter_extents
from meteolake.runtime import new_scratch_path, checkpoint_to_parquet

RECORD_LEVEL, ARCHIVE_LEVEL, ROOT_LEVEL = 0, 3, 6
_NARROW_BYTES, _WIDE_BYTES = 2**16, 2**23
_NODE_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "node": pa.string(),
        "digest": pa.binary(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "readable": pa.bool_(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "sha256": pa.string(),
        "level": pa.int32(),
    }
)


def _build_archive_tree(archive: str, content: bytes) -> Iterator[dict]:
    """Yield the Merkle tree nodes of one archive file, bottom-up from its records."""
    name_hash = sha256(archive.encode()).hexdigest()
    prefix = f"/{name_hash[:2]}/{name_hash[2:5]}/{name_hash[5:32]}"
    nodes = []
    view = memoryview(content)
    for extent in iter_extents(content, gzipped=archive.endswith(".gz")):
        offset = extent.offset
        record_hash = sha256(view[extent.offset : extent.offset + extent.length])
        path = f"{prefix}/{offset // _WIDE_BYTES}/{offset // _NARROW_BYTES}/{offset}"
        digest = sha256(
            struct.pack(">BQQ", RECORD_LEVEL, offset, extent.length)
            + record_hash.digest()
        )
        metadata = {
            "archive": archive,
            "sha256": record_hash.hexdigest(),
            **extent._asdict(),
        }
        nodes.append(
            {"level": RECORD_LEVEL, "node": path, "digest": digest.digest(), **metadata}
        )
    yield from nodes
    for level in range(RECORD_LEVEL + 1, ARCHIVE_LEVEL + 1):
        children_by_parent = groupby(
            nodes, lambda child: child["node"].rpartition("/")[0]
        )
        nodes = []
        for path, children in children_by_parent:
            digest = sha256(
                bytes([level]) + b"".join(map(itemgetter("digest"), children))
            )
            nodes.append({"level": level, "node": path, "digest": digest.digest()})
        yield from nodes


def _build_archive_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(*batch.columns):
            replica, archive, content = (value.as_py() for value in row)
            nodes = [
                {"replica": replica, **node}
                for node in _build_archive_tree(archive, content)
            ]
            yield pa.RecordBatch.from_pylist(nodes, _NODE_SCHEMA)


def _parent_node() -> Column:
    return F.regexp_replace("node", "/[^/]*$", "")


def _nodes_at_level(trees: DataFrame, level: int) -> DataFrame:
    return trees.where(F.col("level") == level)


def build_trees(archives: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Build Merkle trees from `replica`, `archive` and `content`, stored in a new `output_dir`.

    Other columns are ignored. Null names become empty strings, files with null or empty content
    are treated as absent, and duplicate rows count once. Trees built separately can be unioned for
    an audit.
    """
    spark = archives.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "merkle")
    schema = from_arrow_schema(_NODE_SCHEMA)
    name_cols = (F.coalesce(name, F.lit("")) for name in ("replica", "archive"))
    files = archives.select(*name_cols, F.coalesce("content", F.lit(b"")))
    files = files.toDF("replica", "archive", "content")
    files.mapInArrow(_build_archive_trees, schema).write.partitionBy("level").parquet(
        output_dir
    )
    for level in range(ARCHIVE_LEVEL + 1, ROOT_LEVEL + 1):
        children = _nodes_at_level(
            spark.read.schema(schema).parquet(output_dir), level - 1
        )
        child_digests = F.sort_array(
            F.collect_set(F.concat_ws("=", "node", F.hex("digest")))
        )
        nodes = children.groupBy("replica", _parent_node().alias("node")).agg(
            F.unhex(F.sha2(F.array_join(child_digests, "\n"), 256)).alias("digest")
        )
        nodes.write.parquet(f"{output_dir}/level={level}")
    return spark.read.schema(schema).parquet(output_dir)


def replica_roots(trees: DataFrame) -> DataFrame:
    """Return each `replica` and its hex `root`. Equal roots imply equal file names and contents."""
    return _nodes_at_level(trees, ROOT_LEVEL).select(
        "replica", F.lower(F.hex("digest")).alias("root")
    )


def _find_mismatched_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes whose digest appears in only one of the two replicas, as `suspect`."""
    replica_counts = nodes.groupBy("node", "digest").agg(
        F.size(F.collect_set("replica")).alias("n")
    )
    return replica_counts.where(F.col("n") == 1).select(F.col("node").alias("suspect"))


def _find_candidate_records(trees: DataFrame) -> DataFrame:
    """Traverse mismatched nodes from the root down and return the records beneath them."""
    nodes = _nodes_at_level(trees, ROOT_LEVEL)
    for level in reversed(range(ROOT_LEVEL)):
        # Checkpoint so Spark knows this side is small and avoids shuffling the level below.
        mismatched = checkpoint_to_parquet(_find_mismatched_nodes(nodes))
        if mismatched.isEmpty():
            return nodes.limit(0)
        nodes = _nodes_at_level(trees, level).join(
            mismatched, _parent_node() == F.col("suspect"), "semi"
        )
    return nodes


def _find_unmatched_extents(records: DataFrame, trusted: str) -> DataFrame:
    """Group extents by content and return the offsets that occur in only one replica."""
    is_trusted = F.col("replica") == trusted
    content_keys = "archive", "sha256", "length", "readable", "record_id", "target_uri"
    offsets = records.groupBy(*content_keys).agg(
        F.sort_array(F.collect_set(F.when(is_trusted, F.col("offset")))).alias(
            "expected"
        ),
        F.sort_array(F.collect_set(F.when(~is_trusted, F.col("offset")))).alias(
            "found"
        ),
    )
    unmatched = F.arrays_zip(
        F.array_except("expected", "found").alias("expected_offset"),
        F.array_except("found", "expected").alias("found_offset"),
    )
    return offsets.select("*", F.inline(unmatched)).drop("expected", "found")


def audit(trees: DataFrame, trusted: str, checked: str) -> DataFrame:
    """Report where replica `checked` differs from `trusted`. Identical replicas produce no rows.

    Each row has `archive`, `record_id`, `target_uri` and `problem`, plus `expected_` and `found_`
    columns for the offset, length and SHA-256. A record is `altered`, `missing`, `unexpected`, or
    intact but `moved` by corruption earlier in the file. Bytes that cannot be parsed as a record
    are `unreadable`. A replica with no files is treated as missing every record.
    """
    if trusted == checked:
        raise ValueError("an audit needs two different replicas")
    records = _find_candidate_records(
        trees.where(F.col("replica").isin(trusted, checked))
    )
    sides = ("expected", "found")

    def collect_extents(side: str) -> Column:
        offset = F.col(f"{side}_offset")
        extent = F.struct(
            offset.alias("offset"), "length", "sha256", "readable", "target_uri"
        )
        return F.sort_array(F.collect_list(F.when(offset.isNotNull(), extent))).alias(
            side
        )

    # Match record versions by id, falling back to the content hash for extents without one.
    fallback_key = F.when(F.col("record_id").isNull(), F.col("sha256"))
    versions = _find_unmatched_extents(records, trusted).groupBy(
        "archive", "record_id", fallback_key
    )
    paired = versions.agg(*map(collect_extents, sides)).select(
        "archive", "record_id", F.inline(F.arrays_zip(*sides))
    )
    problem = (
        F.when(F.col("found").isNull(), "missing")
        .when(F.col("found.sha256") == F.col("expected.sha256"), "moved")
        .when(F.col("expected").isNotNull(), "altered")
        .when(F.col("found.readable"), "unexpected")
        .otherwise("unreadable")
    )
    return paired.select(
        "archive",
        "record_id",
        F.coalesce("expected.target_uri", "found.target_uri").alias("target_uri"),
        problem.alias("problem"),
        *(
            F.col(side)[field].alias(f"{side}_{field}")
            for side in sides
            for field in ("offset", "length", "sha256")
        ),
    )
