"""Shared helpers for document DataFrames: text access, join keys and temporary column names."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Intermediate arrays are about ten times the size of the text and should fit in the CPU cache.
SLICE_BYTES = 2**19
BATCH_BYTES = 2**22
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Return a non-null join key that is equal only for duplicates of the same document."""
    # Declared nullable to match persisted keys. Otherwise, the cast would add a shuffle to joins.
    text_hash = F.try_add(F.xxhash64(text_or_empty()), F.lit(0))
    return F.struct(F.col("doc_id"), text_hash.alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def limit_arrow_batch_size(documents: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size unless already set, and return `documents` unchanged.

    Both the JVM and each Python worker retain buffers several times the size of the largest batch.
    """
    conf = documents.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return documents


def slice_by_bytes(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about `n_bytes`. Texts are never split, so a long one can far exceed that."""
    sizes = pc.binary_length(texts).to_numpy() + 1
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // n_bytes, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to `text` as an Arrow UDF. Only that column is sent to the Python workers."""

    @F.arrow_udf(result_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in slice_by_bytes(texts, slice_bytes):
                yield func(texts[part])

    return text_udf(text_or_empty())


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()
