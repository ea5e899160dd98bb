"""Pack tokenized documents into fixed-length sequences using best-fit decreasing.

See Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024). Only documents longer
than the sequence length are split, and no tokens are dropped.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from meteolake.llm.bpe import ENCODING_SLICE_BYTES
from meteolake.llm.documents import slice_by_bytes, text_or_empty
from meteolake.llm.tokenizer import Tokenizer
from meteolake.llm.words import lengths_to_offsets, concat_ranges
from meteolake.runtime import get_target_parallelism

_SHARD_BYTES = 2**28
_BATCH_TOKENS = 2**19


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequences of `length` tokens. `end_token` is both the EOS and padding token.

    Each task packs about `pool_tokens` tokens at a time, which bounds its memory use. Every pool
    can leave one sequence nearly empty, so a pool should hold thousands of sequences.
    """

    length: int = 2048
    end_token: str = "<|endoftext|>"
    pool_tokens: int = 2**24


class _CapacityTree:
    """Segment tree of sequences by remaining capacity. Each node stores its subtree's maximum."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._first_leaf)
        self._sequences = defaultdict(list)

    def _refresh(self, remaining: int) -> None:
        max_remaining = self._greatest
        node = self._first_leaf + remaining
        value = remaining if self._sequences[remaining] else 0
        while node and max_remaining[node] != value:
            max_remaining[node] = value
            value = max(value, max_remaining[node ^ 1])
            node = node // 2

    def put(self, sequence_idx: int, remaining: int) -> None:
        self._sequences[remaining].append(sequence_idx)
        self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence as (index, remaining capacity), or return None if none fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._greatest[2 * node] < length)
        remaining = node - self._first_leaf
        sequence_idx = self._sequences[remaining].pop()
        self._refresh(remaining)
        return sequence_idx, remaining


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Return the segment indices in each sequence. Equal lengths are placed in input order."""
    sequences, tree = [], _CapacityTree(capacity)
    order = np.argsort(-lengths, kind="stable")
    for segment_idx, length in zip(order.tolist(), lengths[order].tolist()):
        sequence_idx, remaining = tree.take_tightest(length) or (
            len(sequences),
            capacity,
        )
        if sequence_idx == len(sequences):
            sequences.append([])
        sequences[sequence_idx].append(segment_idx)
        tree.put(sequence_idx, remaining - length)
    return sequences


class _TokenPool:
    """Buffer of concatenated tokens from documents that are packed together."""

    def __init__(self, config: PackingConfig, eos_id: int, dtype: str):
        self._layout = config
        self._end_id = eos_id
        self._dtype = dtype
        self._parts, self.n_tokens = [], 0

    def add(self, doc_ids: pa.Array, token_ids: pa.ListArray) -> None:
        lengths = token_ids.value_lengths().to_numpy()
        tokens = token_ids.flatten().to_numpy().astype(self._dtype)
        tokens = np.insert(tokens, np.cumsum(lengths), self._end_id)
        self._parts.append((doc_ids, tokens, lengths + 1))
        self.n_tokens += len(tokens)

    def pack(self) -> Iterator[dict]:
        """Flush the pool, yielding each batch of packed sequences as a dict of columns."""
        if not self._parts:
            return
        doc_ids, tokens, lengths = zip(*self._parts)
        doc_ids = pa.concat_arrays(doc_ids)
        tokens = np.hstack(tokens)
        lengths = np.hstack(lengths)
        self._parts, self.n_tokens, capacity = [], 0, self._layout.length
        n_segments = -(-lengths // capacity)
        doc_idx = np.repeat(np.arange(len(lengths)), n_segments)
        doc_offsets = capacity * concat_ranges(np.zeros_like(n_segments), n_segments)
        starts = lengths_to_offsets(lengths)[doc_idx] + doc_offsets
        sizes = np.minimum(lengths[doc_idx] - doc_offsets, capacity)
        sequences = best_fit_decreasing(sizes, capacity)
        batch_size = max(1, _BATCH_TOKENS // capacity)
        for batch_start in range(0, len(sequences), batch_size):
            batch = sequences[batch_start : batch_start + batch_size]
            segment_idx = np.hstack(batch)
            list_offsets = lengths_to_offsets(list(map(len, batch)))
            yield self._matrices(
                [(starts[segments], sizes[segments]) for segments in batch], tokens
            ) | {
                "doc_ids": pa.ListArray.from_arrays(
                    list_offsets, doc_ids.take(doc_idx[segment_idx])
                ),
                "doc_offsets": pa.ListArray.from_arrays(
                    list_offsets, doc_offsets[segment_idx]
                ),
            }

    def _matrices(
        self, sequences: list[tuple[np.ndarray, np.ndarray]], tokens: np.ndarray
    ) -> dict:
        input_ids = np.full(
            (len(sequences), self._layout.length), self._end_id, self._dtype
        )
        position_ids = np.zeros_like(input_ids)
        position_range = np.arange(self._layout.length, dtype=self._dtype)
        cu_seqlens = [lengths_to_offsets(sizes).tolist() for _, sizes in sequences]
        for row, (starts, sizes) in enumerate(sequences):
            for start, size, offset in zip(
                starts.tolist(), sizes.tolist(), cu_seqlens[row]
            ):
                input_ids[row, offset : offset + size] = tokens[start : start + size]
                position_ids[row, offset : offset + size] = position_range[:size]
        return {
            "n_tokens": [offsets[-1] for offsets in cu_seqlens],
            "input_ids": [row.tobytes() for row in input_ids],
            "position_ids": [row.tobytes() for row in position_ids],
            "cu_seqlens": cu_seqlens,
        }


def _pack_batches(
    pool: _TokenPool, tokenizer: Tokenizer, batches: Iterable, pool_tokens: int
) -> Iterator[dict]:
    for batch in batches:
        for chunk in slice_by_bytes(
            batch["text"], min(ENCODING_SLICE_BYTES, pool_tokens)
        ):
            pool.add(batch["doc_id"][chunk], tokenizer.encode(batch["text"][chunk]))
            if pool.n_tokens >= pool_tokens:
                yield from pool.pack()
    yield from pool.pack()


def _shard_count(texts: DataFrame) -> int:
    """Choose a shard count that keeps shards small and, given enough text, uses the whole cluster."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    parallelism = min(
        get_target_parallelism(texts.sparkSession), n_bytes // ENCODING_SLICE_BYTES
    )
    return max(math.ceil(n_bytes / _SHARD_BYTES), parallelism)


def pack(
    documents: DataFrame,
    tokenizer: Tokenizer,
    config: PackingConfig = PackingConfig(),
    n_shards: int = 0,
) -> DataFrame:
    """Tokenize and pack documents into one row per `shard` and `sequence` (its index in the shard).

    `input_ids` and `position_ids` hold `config.length` little-endian unsigned integers, 16-bit if
    the values fit and 32-bit otherwise; see `as_matrix`. `cu_seqlens` holds the cumulative segment
    lengths from 0 to `n_tokens`. Positions restart in each segment and are 0 in the padding.
    Segment `i` contains the tokens of document `doc_ids[i]` starting at token `doc_offsets[i]`.

    Every input row is packed, including duplicates, and a null or empty text yields only the EOS
    token. Rows are partitioned and sorted by hash, so the result does not depend on the input
    partitioning. By default, the number of shards is derived from the total text size.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    dtype = "<u2" if max(tokenizer.size, config.length) <= 2**16 else "<u4"
    eos_id = tokenizer.special_ids[config.end_token]
    schema = pa.schema(
        {
            "shard": pa.int32(),
            "sequence": pa.int64(),
            "n_tokens": pa.int32(),
            "input_ids": pa.binary(),
            "position_ids": pa.binary(),
            "cu_seqlens": pa.list_(pa.int32()),
            "doc_ids": pa.list_(to_arrow_type(texts.schema["doc_id"].dataType)),
            "doc_offsets": pa.list_(pa.int64()),
        }
    )

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        sequence_offset = 0
        pool = _TokenPool(config, eos_id, dtype)
        for columns in _pack_batches(pool, tokenizer, batches, config.pool_tokens):
            n_rows = len(columns["n_tokens"])
            key_columns = {
                "shard": [shard] * n_rows,
                "sequence": sequence_offset + np.arange(n_rows),
            }
            yield pa.record_batch(key_columns | columns, schema=schema)
            sequence_offset += n_rows

    row_hash = F.xxhash64("doc_id", "text")
    shards = texts.repartition(
        n_shards or _shard_count(texts), row_hash
    ).sortWithinPartitions(row_hash)
    return shards.mapInArrow(pack_shard, from_arrow_schema(schema))


def write_packed(packed: DataFrame, output_dir: str) -> DataFrame:
    """Write packed sequences to a new directory, one Parquet file per shard, and read them back."""
    options = {"compression": "zstd", "parquet.block.size": 2**25}
    packed.write.options(**options).parquet(output_dir)
    return packed.sparkSession.read.schema(packed.schema).parquet(output_dir)


def as_matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Decode a binary `input_ids` or `position_ids` column into an (n_sequences, length) array."""
    rows = column.to_pylist()
    itemsize = len(rows[0]) // length if rows else 2
    return np.frombuffer(b"".join(rows), f"<u{itemsize}").reshape(len(rows), length)
