"""Bloom filters over a column of 64-bit hashes, built and merged with Spark.

A filter is an array of 64-bit slots, and each hash sets four bits in one slot. Its size scales with
the number of hashes up to `max_bytes`, which limits the data collected and broadcast. A fuller
filter has more false positives but no false negatives, so callers that verify their candidates get
the same result at any size. If saturation is certain, an all-ones filter is returned instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

MAX_FILTER_BYTES = 2**26
_MIN_FILTER_BYTES = 2**20
_BYTES_PER_HASH = 2
# At this many hashes per slot, the false positive rate is about 99%.
_HASHES_PER_FULL_SLOT = 128
_SEGMENT_SLOTS = 2**11
_SEGMENT_SCHEMA = "segment int, slots binary, once binary, twice binary"


def _bit_positions(hashes: np.ndarray, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot index and bit mask for each hash."""
    hashes = hashes.view(np.uint64)
    bits = np.zeros_like(hashes)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return (hashes >> np.uint64(24)).view(np.int64) % n_slots, bits


def may_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots, bits = _bit_positions(hashes, len(bloom_filter))
    return bloom_filter[slots] & bits == bits


class _FilterPair:
    """Two filters that track the bits set at least `once` and at least `twice`."""

    def __init__(self, n_slots: int):
        self.once, self.twice = np.zeros((2, n_slots), np.uint64)

    def merge(self, slots: np.ndarray, once: np.ndarray, twice: np.ndarray) -> None:
        """Merge another pair's `slots`, which must be distinct. Bits set in both count twice."""
        self.twice[slots] |= twice | (self.once[slots] & once)
        self.once[slots] |= once

    def add(self, hashes: np.ndarray) -> None:
        hashes, counts = np.unique(hashes, return_counts=True)
        slots, bits = _bit_positions(hashes, len(self.once))
        pending = (slots, bits, bits * (counts > 1))
        while len(pending[0]):
            first_per_slot = np.unique(pending[0], return_index=True)[1]
            self.merge(*(column[first_per_slot] for column in pending))
            pending = tuple(np.delete(column, first_per_slot) for column in pending)

    def segments(self) -> Iterator[pa.RecordBatch]:
        """Yield only non-empty slots, by segment, so a task's output is bounded by its input."""
        used_slots = np.flatnonzero(self.once).astype(np.int32)
        segment_ids, starts = np.unique(used_slots // _SEGMENT_SLOTS, return_index=True)
        if len(used_slots):
            columns = (used_slots, self.once[used_slots], self.twice[used_slots])
            packed = (
                [part.tobytes() for part in np.split(c, starts[1:])] for c in columns
            )
            yield pa.record_batch(
                [segment_ids, *packed], ["segment", "slots", "once", "twice"]
            )


def _build_filter(
    hashes: DataFrame, bits_column: str, max_bytes: int
) -> Broadcast[np.ndarray]:
    n_hashes = hashes.count()
    broadcast = hashes.sparkSession.sparkContext.broadcast
    n_slots = min(max(n_hashes * _BYTES_PER_HASH, _MIN_FILTER_BYTES), max_bytes) // 8
    if n_hashes > _HASHES_PER_FULL_SLOT * n_slots:
        return broadcast(~np.zeros(1, np.uint64))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = _FilterPair(n_slots)
        for batch in batches:
            filters.add(batch.column(0).to_numpy())
        yield from filters.segments()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = _FilterPair(n_slots)
        for batch in batches:
            for segment in batch.to_pylist():
                bits = (
                    np.frombuffer(segment[name], np.uint64)
                    for name in ("once", "twice")
                )
                filters.merge(np.frombuffer(segment["slots"], np.int32), *bits)
        yield from filters.segments()

    merged = (
        hashes.mapInArrow(build, _SEGMENT_SCHEMA)
        .repartition("segment")
        .mapInArrow(merge, _SEGMENT_SCHEMA)
    )
    bloom_filter = np.zeros(n_slots, np.uint64)
    for slots, bits in merged.select("slots", bits_column).collect():
        bloom_filter[np.frombuffer(slots, np.int32)] = np.frombuffer(bits, np.uint64)
    return broadcast(bloom_filter)


def build_membership_filter(
    hashes: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> Broadcast[np.ndarray]:
    """Build and broadcast a filter of every hash in the single-column DataFrame `hashes`."""
    return _build_filter(hashes, "once", max_bytes)


def build_duplicate_filter(
    hashes: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> Broadcast[np.ndarray]:
    """Build and broadcast a filter of hashes that occur more than once across all partitions."""
    return _build_filter(hashes, "twice", max_bytes)
