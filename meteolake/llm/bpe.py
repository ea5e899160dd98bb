"""Byte-pair encoding and decoding of DataFrames. Neither operation requires a shuffle.

Ids are stored as `token_ids`: one binary value of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.documents import (
    as_bytes,
    slice_by_bytes,
    unique_column_name,
    text_or_empty,
)
from meteolake.llm.tokenizer import Tokenizer
from meteolake.llm.words import lengths_to_offsets

# Large enough that most words in a slice are duplicates, which are only encoded once.
ENCODING_SLICE_BYTES = 2**22


def _serialize_token_ids(ids: pa.ListArray) -> pa.Array:
    offsets = (4 * lengths_to_offsets(ids.value_lengths().to_numpy())).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(ids.flatten().to_numpy().astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)


def _deserialize_token_ids(values: pa.Array) -> pa.ListArray:
    raw = as_bytes(values)
    offsets = lengths_to_offsets([len(value) // 4 for value in raw])
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.frombuffer(v, "<u4") for v in raw])
    )


def encode(
    documents: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Add `token_ids` and `n_tokens` columns, plus the `decoded` text if `round_trip` is set.

    Null or empty text has no tokens and decodes to an empty string. Special token strings in the
    text are encoded as special tokens. Words and texts are never truncated.
    """
    fields = {"token_ids": "binary"} | ({"decoded": "string"} if round_trip else {})

    @F.arrow_udf(", ".join(map(" ".join, fields.items())))
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_bytes(texts, ENCODING_SLICE_BYTES):
                ids = tokenizer.encode(texts[chunk])
                for part in slice_by_bytes(texts[chunk]):
                    decoded = [tokenizer.decode(ids[part])] if round_trip else []
                    yield pa.StructArray.from_arrays(
                        [_serialize_token_ids(ids[part]), *decoded], list(fields)
                    )

    temp_col = unique_column_name(documents, "encoded")
    columns = {field: F.col(temp_col)[field] for field in fields}
    columns["n_tokens"] = (F.octet_length(columns["token_ids"]) / 4).cast("long")
    return (
        documents.withColumn(temp_col, encode_udf(text_or_empty()))
        .withColumns(columns)
        .drop(temp_col)
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column, including special tokens.

    Null ids decode to an empty string, and invalid UTF-8 is replaced with U+FFFD. An
    out-of-vocabulary id raises an error, since it means the ids came from a different tokenizer.
    """

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for part in slice_by_bytes(values):
                yield tokenizer.decode(_deserialize_token_ids(values[part]))

    return df.withColumn("decoded", decode_udf(F.coalesce("token_ids", F.lit(b""))))
