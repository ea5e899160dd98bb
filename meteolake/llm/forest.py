"""The task-local part of a MinHash LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Each text has one label (a MinHash signature) per tree. Two texts with Jaccard similarity `s` share
the first `d` values of a label with probability `s ** d`, so the probability of missing a pair is
known at every depth and gives the search its stopping criterion (Aumueller et al., ESA 2019).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np

from meteolake.llm.words import TokenizedTexts, mix64, lengths_to_offsets

_WORKING_CELLS = 2**18


def shingle_sets(texts: Sequence[bytes], size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of `size` words.

    A shorter text gets a single shingle of all its words, or of its raw bytes if it has no words.
    """
    words = TokenizedTexts(texts)
    grams, sets = words.grams(size), []
    for text, start, end in zip(
        texts, words.bounds.tolist(), words.bounds[1:].tolist()
    ):
        if end - start >= size:
            hashes = np.sort(grams[start : end - size + 1])
            sets.append(hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))])
        else:
            text_hash = blake2b(
                words.hashes[start:end].tobytes() or text, digest_size=8
            )
            sets.append(np.frombuffer(text_hash.digest(), np.uint64))
    return sets


class _JaccardIndex:
    """Bitset index for exact Jaccard similarity, with one bit per shingle found in multiple sets."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self._sizes = np.array([len(shingles) for shingles in sets])
        _, shingle_ids, counts = np.unique(
            np.hstack(sets), return_inverse=True, return_counts=True
        )
        columns = np.cumsum(counts > 1)
        is_shared = counts[shingle_ids] > 1
        row = np.repeat(np.arange(len(sets)), self._sizes)[is_shared]
        column = columns[shingle_ids[is_shared]]
        self._bits = np.zeros((len(sets), columns[-1] // 64 + 1), np.uint64)
        np.add.at(
            self._bits,
            (row, column // 64),
            np.uint64(1) << (column % 64).astype(np.uint64),
        )

    def jaccard(self, pairs: np.ndarray) -> np.ndarray:
        n_common = np.zeros(len(pairs))
        step = max(1, _WORKING_CELLS // self._bits.shape[1])
        for i in range(0, len(pairs), step):
            a, b = pairs[i : i + step].T
            n_common[i : i + step] = np.bitwise_count(
                self._bits[a] & self._bits[b]
            ).sum(axis=1)
        return n_common / (self._sizes[pairs].sum(axis=1) - n_common)


def trie_nodes(labels: np.ndarray) -> np.ndarray:
    """Map labels [text, tree, position] to the trie nodes on their paths, [depth - 1, text, tree].

    After sorting, labels under the same node are adjacent, so a new node starts wherever a label's
    prefix differs from the previous label's.
    """
    flat = labels.reshape(-1, labels.shape[2]).T
    order = np.lexsort(flat[::-1])
    is_new_node = np.logical_or.accumulate(
        flat[:, order[1:]] != flat[:, order[:-1]], axis=0
    )
    nodes = np.zeros(flat.shape, np.int32)
    nodes[:, order[1:]] = np.cumsum(is_new_node, axis=1)
    return nodes.reshape(-1, *labels.shape[:2])


@dataclass(frozen=True)
class LSHForest:
    """Near-duplicate search with a Jaccard similarity threshold and a target recall.

    A pair exactly at `threshold` is found with probability at least `recall`, and more similar
    pairs are missed far less often. More trees allow longer prefixes, reducing false positives
    among the candidates.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    n_trees: int = 32

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1 and 0 < self.recall < 1 and 0 < self.n_trees <= 64
        ):
            raise ValueError(
                "threshold and recall must be between 0 and 1, with 1 to 64 trees"
            )
        if self.miss_chance(self.threshold, 1) > 1 - self.recall:
            raise ValueError(
                f"{self.n_trees} trees cannot reach this recall at this threshold"
            )

    def miss_chance(
        self, similarity: float | np.ndarray, depth: int
    ) -> float | np.ndarray:
        """Return the probability that a pair with `similarity` collides in no tree at `depth`."""
        return (1 - similarity**depth) ** self.n_trees

    @property
    def depths(self) -> range:
        """Prefix lengths to search, from full labels to one below the depth a single pair needs."""
        per_tree_recall = 1 - (1 - self.recall) ** (1 / self.n_trees)
        target_depth = int(np.log(per_tree_recall) / np.log(self.threshold))
        return range(target_depth + 2, max(target_depth - 2, 0), -1)

    def labels(self, sets: Sequence[np.ndarray], depth: int) -> np.ndarray:
        """Compute the first `depth` MinHash values of every label, as [text, tree, position]."""
        shingles = np.concatenate(sets).astype(np.uint32) | np.uint32(1)
        starts = lengths_to_offsets([len(shingles) for shingles in sets])[:-1]
        seeds = np.arange(1, depth * self.n_trees + 1, dtype=np.uint64)
        multipliers = mix64(seeds).astype(np.uint32)[:, None] | np.uint32(1)
        step = max(1, _WORKING_CELLS // len(shingles))
        minhashes = [
            np.minimum.reduceat(multipliers[i : i + step] * shingles, starts, axis=1)
            for i in range(0, len(multipliers), step)
        ]
        return np.concatenate(minhashes).reshape(depth, self.n_trees, len(sets)).T

    def subtries(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Hash each label's shortest prefix to a subtrie key, as [text, tree].

        Searches never cross subtrie boundaries.
        """
        hashes = np.arange(self.n_trees, dtype=np.uint64)[:, None] << np.uint64(32)
        for values in self.labels(sets, self.depths[-1]).T:
            hashes = mix64(hashes + values)
        return hashes.T.astype(np.int64)

    def links(
        self,
        sets: Sequence[np.ndarray],
        left: np.ndarray,
        right: np.ndarray,
        tree_masks: np.ndarray,
    ) -> np.ndarray:
        """Return verified pairs `a < b` with `a` in `left` and `b` in `right`, as `sets` indices.

        A pair is compared only if the first tree in which it shares a subtrie is set in
        `tree_masks[a]`, so only one of the tasks that receive the pair compares it.

        The search starts with full labels and shortens the prefix. It stops for a text once the
        expected number of missed matches, estimated from those found plus one at the threshold, is
        at most `1 - recall`. Texts with many borderline matches are therefore searched to shorter
        prefixes than texts with none.
        """
        nodes = trie_nodes(self.labels(sets, self.depths[0]))
        jaccard_index = _JaccardIndex(sets)

        def shares_prefix(depth: int) -> np.ndarray:
            return nodes[depth - 1, left, None] == nodes[depth - 1, right]

        first_tree = shares_prefix(self.depths[-1]).argmax(axis=2)
        unchecked = (left[:, None] < right) & (
            tree_masks[left, None] >> first_tree & 1 == 1
        )
        is_active = np.ones(len(sets), bool)
        matches = np.empty((0, 2), np.int64)
        similarities = np.empty(0)
        for depth in self.depths:
            eligible = unchecked & (is_active[left, None] | is_active[right])
            if not eligible.any():
                break
            a, b = np.nonzero(eligible & shares_prefix(depth).any(axis=2))
            unchecked[a, b] = False
            candidates = np.column_stack([left[a], right[b]])
            jaccard = jaccard_index.jaccard(candidates)
            matches = np.concatenate([matches, candidates[jaccard >= self.threshold]])
            similarities = np.concatenate(
                [similarities, jaccard[jaccard >= self.threshold]]
            )
            miss_probs = np.repeat(self.miss_chance(similarities, depth), 2)
            expected_misses = np.bincount(
                matches.ravel(), miss_probs / (1 - miss_probs), len(sets)
            )
            is_active = (
                expected_misses + self.miss_chance(self.threshold, depth)
                > 1 - self.recall
            )
        return matches
