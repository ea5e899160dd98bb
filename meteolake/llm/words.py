"""Vectorized extraction of words and word n-grams from texts, as flat arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by at this from are have",
    "der die das und zu den von mit ist des sich nicht auf für ein eine im dem als",
    "le la les de et un une du en que est pour dans pas sur au avec",
    "el los las y del se por con para no una al",
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
_WORD_TRANSLATION_TABLE = bytes(
    b if b > 0x7F or bytes([b]).isalnum() else 0 for b in range(256)
).lower()


def stop_words() -> list[str]:
    return " ".join(STOP_WORDS).split()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


class TokenizedTexts:
    """The words in a batch of UTF-8 texts, indexed consecutively across the batch.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Text `i` spans words `bounds[i]:bounds[i + 1]`, and `owners` maps each word to its text index.
    """

    def __init__(self, texts: Sequence[bytes]):
        joined = b"\0".join([b"", *texts, bytes(8)]).translate(_WORD_TRANSLATION_TABLE)
        self._bytes = np.frombuffer(joined, np.uint8)
        word_boundaries = np.flatnonzero(np.diff(self._bytes != 0)) + 1
        self._starts = word_boundaries[::2].copy()
        self.lengths = word_boundaries[1::2] - self._starts
        self.bounds = np.searchsorted(
            self._starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = self._hash_words()

    def _hash_words(self) -> np.ndarray:
        """Hash each word by summing its 8-byte blocks, each mixed with its offset in the word."""
        blocks = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))
        hashes = mix64(
            blocks[self._starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_words), n_tail_blocks)
        n_bytes = np.minimum(self.lengths[word_idx] - offsets, 8)
        tail_blocks = (
            blocks[self._starts[word_idx] + offsets] & _LOW_BYTE_MASKS[n_bytes]
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(tail_blocks + offsets.astype(np.uint64) * _HASH_MULTIPLIER),
        )
        return hashes

    def grams(self, size: int) -> np.ndarray:
        """Hash the n-gram starting at each word. Only the hashes at `fitting(size)` are valid."""
        hashes = self.hashes.copy()
        for step in range(1, size):
            hashes *= _HASH_MULTIPLIER
            hashes[:-step] += self.hashes[step:]
        return mix64(hashes)

    def fitting(self, size: int) -> np.ndarray:
        """Return the start indices of the `size`-word n-grams that lie within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def spelled(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Return the words in each index range as a list of strings."""
        word_idx = concat_ranges(starts, ends - starts)
        word_bytes = self._bytes[
            concat_ranges(self._starts[word_idx], self.lengths[word_idx])
        ]
        offsets = lengths_to_offsets(self.lengths[word_idx]).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_idx), *map(pa.py_buffer, (offsets, word_bytes))
        )
        return pa.ListArray.from_arrays(lengths_to_offsets(ends - starts), words)
