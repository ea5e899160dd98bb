"""Apply ranked byte-pair encoding (BPE) merges to words."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa

from meteolake.llm.words import lengths_to_offsets

SHORT_WORD_PARTS = 128


class MergeTable:
    """BPE merge rules: adjacent ids `left[rank]` and `right[rank]` merge into `merged[rank]`."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self._pairs = pd.Index(left.astype(np.int64) << 32 | right)
        self._merged = merged.astype(np.int32)
        self._no_rank = len(merged)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return (
            np.where(ranks < 0, self._no_rank, ranks)
            .astype(np.int32)
            .reshape(left.shape)
        )

    def _delete_boundaries(
        self, symbols: np.ndarray, ranks: np.ndarray, merge_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at `merge_pos` in each word and recompute the adjacent pairs' ranks."""
        (n_words, width), word_idx = ranks.shape, np.arange(len(ranks))
        symbols[word_idx, merge_pos + 1] = self._merged[ranks[word_idx, merge_pos]]
        symbols = symbols[np.arange(width + 1) != merge_pos[:, None]].reshape(
            n_words, width
        )
        ranks = ranks[np.arange(width) != merge_pos[:, None]].reshape(
            n_words, width - 1
        )
        for neighbour in (merge_pos - 1, merge_pos):
            in_bounds = (neighbour >= 0) & (neighbour < width - 1)
            row = word_idx[in_bounds]
            column = neighbour[in_bounds]
            ranks[row, column] = self._ranks(
                symbols[row, column], symbols[row, column + 1]
            )
        return symbols, ranks

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """Apply merges to one long word using a heap, since rescanning it would be quadratic."""
        ranks = self._ranks(symbols[:-1], symbols[1:]).tolist()
        length = len(symbols)
        ids = symbols.tolist()
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 1))
        heap = sorted(
            rank * length + pos
            for pos, rank in enumerate(ranks)
            if rank != self._no_rank
        )
        ranks.append(self._no_rank)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), length)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos] = int(self._merged[rank]), None
            ranks[pos] = ranks[removed_pos] = self._no_rank
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < length:
                    pair, ranks[left] = (
                        ids[left] << 32 | ids[next_pos[left]],
                        self._no_rank,
                    )
                    if pair in self._pairs:
                        ranks[left] = self._pairs.get_loc(pair)
                        heapq.heappush(heap, ranks[left] * length + left)
        return np.array(
            [token_id for token_id in ids if token_id is not None], np.int32
        )

    def apply(self, ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return each word's token ids. Word `i` has the byte ids `ids[offsets[i]:offsets[i + 1]]`.

        A short word is stored as two contiguous arrays: its symbols and the ranks of its adjacent
        pairs. The lowest-ranked pair, leftmost on ties, is merged until no merge applies. Words
        with the same number of symbols are batched as rows of one matrix, and after each merge
        they are combined with the words that started one symbol shorter.
        """
        lengths = np.diff(offsets)
        long_word_idx = np.flatnonzero(lengths > SHORT_WORD_PARTS)
        results = [
            ([i], self._merge_long(ids[offsets[i] : offsets[i + 1]])[None])
            for i in long_word_idx
        ]
        max_width = int(lengths.max(initial=1, where=lengths <= SHORT_WORD_PARTS))
        word_idx = np.empty(0, np.int64)
        symbols = np.empty((0, max_width), np.int32)
        ranks = symbols[:, 1:]
        for width in range(max_width, 0, -1):
            new_word_idx = np.flatnonzero(lengths == width)
            new_symbols = ids[offsets[new_word_idx, None] + np.arange(width)]
            word_idx = np.concatenate([word_idx, new_word_idx])
            symbols = np.concatenate([symbols, new_symbols])
            ranks = np.concatenate(
                [ranks, self._ranks(new_symbols[:, :-1], new_symbols[:, 1:])]
            )
            if width == 1:
                results.append((word_idx, symbols))
                break
            merge_pos = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(merge_pos)), merge_pos] != self._no_rank
            results.append((word_idx[~can_merge], symbols[~can_merge]))
            word_idx = word_idx[can_merge]
            symbols, ranks = self._delete_boundaries(
                symbols[can_merge], ranks[can_merge], merge_pos[can_merge]
            )
        token_counts = np.concatenate([np.full(*tokens.shape) for _, tokens in results])
        flat_tokens = np.concatenate([tokens.ravel() for _, tokens in results])
        order = np.argsort(np.concatenate([indices for indices, _ in results]))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(token_counts), flat_tokens
        ).take(order)
