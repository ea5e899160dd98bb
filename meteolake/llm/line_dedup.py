"""Line-level deduplication of boilerplate such as menus, footers and licence notices."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm import bloom
from meteolake.llm.documents import (
    as_bytes,
    apply_text_udf,
    document_key,
    slice_by_bytes,
    unique_column_name,
    text_or_empty,
)
from meteolake.runtime import checkpoint_to_parquet

MAX_BROADCAST_KEYS = 250_000
_LINES_SCHEMA = "array<struct<line: int, hash: long, digest: binary>>"


def _iter_line_digests(text: bytes, min_length: int) -> Iterator[tuple[int, bytes]]:
    """Yield the line number and SHA-256 digest of each normalized line that meets `min_length`."""
    for line_number, line in enumerate(text.lower().split(b"\n")):
        key = line.strip()
        # A UTF-8 character is at most four bytes, so long keys can skip decoding.
        if (
            len(key) >= 4 * min_length
            or len(key.decode(errors="replace")) >= min_length
        ):
            yield line_number, sha256(key).digest()


def _explode_line_hashes(documents: DataFrame, min_length: int) -> DataFrame:
    def hash_lines(texts: pa.Array) -> pa.Array:
        lines = [
            [
                (n, int.from_bytes(digest[:8], "big", signed=True), digest)
                for n, digest in digests
            ]
            for digests in (
                _iter_line_digests(text, min_length) for text in as_bytes(texts)
            )
        ]
        fields = {"line": pa.int32(), "hash": pa.int64(), "digest": pa.binary()}
        return pa.array(lines, pa.list_(pa.struct(fields)))

    hashed = documents.select(
        document_key(), apply_text_udf(hash_lines, _LINES_SCHEMA)
    ).toDF("identity", "lines")
    return hashed.select("identity", F.inline("lines"))


def _is_candidate_duplicate(duplicate_filter: Broadcast[np.ndarray]) -> Column:
    @F.arrow_udf("boolean")
    def may_be_duplicate(hashes: pa.Array) -> pa.Array:
        return pa.array(bloom.may_contain(duplicate_filter.value, hashes.to_numpy()))

    return may_be_duplicate("hash")


def _confirm_duplicates(
    candidates: DataFrame, min_documents: int, keep: str
) -> DataFrame:
    """Return each `digest` in at least `min_documents` documents, with the id that keeps the line."""
    occurrences = candidates.select(
        "digest", F.struct("identity.doc_id").alias("holder")
    ).distinct()
    retained_id = {"first": F.min, "last": F.max}[keep]("holder")["doc_id"]
    doc_counts = occurrences.groupBy("digest").agg(
        retained_id.alias("keeper"), F.count("*").alias("n")
    )
    return doc_counts.filter(F.col("n") >= min_documents).drop("n")


def _lines_to_drop_by_broadcast(duplicates: DataFrame, min_length: int) -> Column:
    retained_ids = duplicates.sparkSession.sparkContext.broadcast(
        {bytes(digest): retained_id for digest, retained_id in duplicates.collect()}
    )

    @F.arrow_udf("array<int>")
    def find_lines_to_drop(doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
        get_retained_id = retained_ids.value.get
        lines_to_drop = [
            [
                n
                for n, digest in _iter_line_digests(text, min_length)
                if get_retained_id(digest, doc_id) != doc_id
            ]
            for chunk in slice_by_bytes(texts)
            for doc_id, text in zip(doc_ids[chunk].to_pylist(), as_bytes(texts[chunk]))
        ]
        return pa.array(lines_to_drop, pa.list_(pa.int32()))

    return find_lines_to_drop("doc_id", text_or_empty())


def _lines_to_drop_by_join(candidates: DataFrame, duplicates: DataFrame) -> DataFrame:
    is_retained = F.col("identity.doc_id").eqNullSafe(F.col("keeper"))
    lines_to_drop = candidates.join(duplicates, "digest").filter(~is_retained)
    return lines_to_drop.groupBy("identity").agg(F.collect_set("line"))


def _without(documents: DataFrame, lines_to_drop: Column) -> DataFrame:
    lines_col = unique_column_name(documents, "lines")
    lines = F.col(lines_col)
    lines_to_keep = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), lines_to_drop
    )
    deduplicated_text = F.array_join(
        F.transform(lines_to_keep, lambda line_number: lines[line_number]), "\n"
    )
    columns = {
        "text": F.when(F.size(lines_to_drop) > 0, deduplicated_text).otherwise(
            F.col("text")
        ),
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.size(lines_to_drop).cast("long"),
    }
    return (
        documents.withColumn(lines_col, F.split(text_or_empty(), "\n"))
        .withColumns(columns)
        .drop(lines_col)
    )


def drop_repeated_lines(
    documents: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    keep: str = "first",
    max_filter_bytes: int = bloom.MAX_FILTER_BYTES,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Remove cross-document duplicate lines from `text`, and add `n_lines` and `n_dropped`.

    The deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. A key of at
    least `min_length` characters that appears in at least `min_documents` distinct ids is retained
    only for the lowest id (`keep="first"`) or the highest (`"last"`), which keeps every occurrence.
    Duplicate rows count once and get the same result. A null or empty text counts as one empty line
    and is left unchanged; a text whose lines are all dropped becomes empty.

    Two Bloom filters track the hashes seen once and twice. Only lines that match the second are
    shuffled, as SHA-256 digests, for an exact count. Confirmed keys are broadcast if there are at
    most `max_broadcast_keys`, and joined otherwise. Neither size limit affects the result.
    """
    if min_documents < 2 or keep not in ("first", "last"):
        raise ValueError("min_documents must be at least 2, and keep 'first' or 'last'")
    lines = checkpoint_to_parquet(_explode_line_hashes(documents, min_length))
    candidates = lines.filter(
        _is_candidate_duplicate(
            bloom.build_duplicate_filter(lines.select("hash"), max_filter_bytes)
        )
    )
    duplicates = checkpoint_to_parquet(
        _confirm_duplicates(candidates, min_documents, keep)
    )
    join_key = unique_column_name(documents, "loser")
    dropped_col = unique_column_name(documents, "dropped")
    if duplicates.count() <= max_broadcast_keys:
        flagged = documents.withColumn(
            dropped_col, _lines_to_drop_by_broadcast(duplicates, min_length)
        )
    else:
        lines_to_drop = _lines_to_drop_by_join(candidates, duplicates).toDF(
            join_key, dropped_col
        )
        flagged = documents.join(
            lines_to_drop, document_key() == F.col(join_key), "left"
        ).drop(join_key)
    return _without(flagged, F.coalesce(dropped_col, F.array())).drop(dropped_col)
