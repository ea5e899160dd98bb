"""Benchmark contamination detection by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

In every run of `span` words, the k-gram with the minimum hash is selected as a fingerprint. The
selection depends only on those words, so two texts that share such a run share a fingerprint at
the same offset within it. Joining on fingerprints and expanding each match to its surrounding
windows therefore finds every shared window, and comparing the words removes false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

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
    unique_column_name,
)
from meteolake.llm.words import TokenizedTexts, lengths_to_offsets
from meteolake.operators.joins import skewed_join
from meteolake.runtime import checkpoint_to_parquet

_FINGERPRINT_SCHEMA = """struct<n_words: long, fingerprints: array<struct<
    span: long, hash: long, at: long,
    before: array<string>, gram: array<string>, after: array<string>
>>>"""


class _WinnowingScheme(NamedTuple):
    """Winnowing parameters for windows of `span` to `longest` words."""

    span: int
    longest: int

    @property
    def gram_size(self) -> int:
        return self.span // 2 + 1


def _build_schemes(window: int) -> list[_WinnowingScheme]:
    """Build one scheme for full windows and progressively finer ones for shorter items."""
    schemes = [_WinnowingScheme(window, window)]
    while (span := schemes[-1].span) > 1:
        schemes.append(_WinnowingScheme(span // 2, span - 1))
    return schemes


def winnow(
    words: TokenizedTexts, gram_size: int, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's starting word position and hash. Ties go to the rightmost hash."""
    hashes = words.grams(gram_size)
    minima = hashes.copy()
    offsets = np.zeros(len(hashes), np.int16)
    for step in range(1, span - gram_size + 1):
        np.maximum(
            offsets[:-step],
            (hashes[step:] <= minima[:-step]) * np.int16(step),
            offsets[:-step],
        )
        np.minimum(minima[:-step], hashes[step:], minima[:-step])
    window_starts = words.fitting(span)
    positions = window_starts + offsets[window_starts]
    positions = positions[np.diff(positions, prepend=-1) > 0]
    return positions, hashes[positions]


def _attach_context(
    words: TokenizedTexts,
    scheme: _WinnowingScheme,
    positions: np.ndarray,
    hashes: np.ndarray,
) -> pa.Array:
    """Build fingerprint structs with enough context words to cover any enclosing window."""
    text_start = words.bounds[words.owners[positions]]
    text_end = words.bounds[words.owners[positions] + 1]
    gram_end = positions + scheme.gram_size
    context_size = scheme.longest - scheme.gram_size
    fields = {
        "span": np.full(len(positions), scheme.span),
        "hash": hashes.view(np.int64),
        "at": positions - text_start,
        "before": words.spelled(
            np.maximum(positions - context_size, text_start), positions
        ),
        "gram": words.spelled(positions, gram_end),
        "after": words.spelled(gram_end, np.minimum(gram_end + context_size, text_end)),
    }
    return pa.record_batch(fields).to_struct_array()


def _compute_fingerprints(
    schemes: Sequence[_WinnowingScheme], bloom_filter: Broadcast | None = None
) -> Column:
    """Compute each text's `n_words` and `fingerprints`, prefiltered by `bloom_filter` if given."""

    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(as_bytes(texts))
        text_indices = []
        fingerprints = []
        for scheme in schemes:
            positions, hashes = winnow(words, scheme.gram_size, scheme.span)
            if bloom_filter is not None:
                is_candidate = bloom.may_contain(bloom_filter.value, hashes)
                positions = positions[is_candidate]
                hashes = hashes[is_candidate]
            text_indices.append(words.owners[positions])
            fingerprints.append(_attach_context(words, scheme, positions, hashes))
        text_indices = np.concatenate(text_indices)
        by_text = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))),
            pa.concat_arrays(fingerprints).take(
                np.argsort(text_indices, kind="stable")
            ),
        )
        return pa.StructArray.from_arrays(
            [words.counts, by_text], ["n_words", "fingerprints"]
        )

    return apply_text_udf(fingerprint_texts, _FINGERPRINT_SCHEMA).alias("found")


def _item_fingerprints(benchmark: DataFrame, window: int) -> DataFrame:
    """Fingerprint each benchmark item using the coarsest scheme that fits its windows."""
    schemes = _build_schemes(window)
    n_words = F.col("found.n_words")
    coarsest_span = F.coalesce(
        *(F.when(n_words >= scheme.span, scheme.span) for scheme in schemes)
    )
    fingerprints = F.filter(
        "found.fingerprints", lambda fp: fp["span"] == coarsest_span
    )
    return benchmark.select("item_id", _compute_fingerprints(schemes)).select(
        "item_id",
        F.least(n_words, F.lit(window)).alias("window"),
        F.inline(fingerprints),
    )


def _words_with_context() -> Column:
    """Concatenate a fingerprint's k-gram with `n_before` and `n_after` context words as `words`."""
    before = F.reverse(F.slice(F.reverse("before"), 1, "n_before"))
    return F.concat_ws(" ", before, "gram", F.slice("after", 1, "n_after")).alias(
        "words"
    )


def _explode_windows(items: DataFrame) -> DataFrame:
    """Explode each item fingerprint into one row per item window that contains it."""
    n_context = (F.col("window") - F.size("gram")).cast("int")
    offsets = F.sequence(
        n_context - F.least(n_context, F.size("after")),
        F.least(n_context, F.size("before")),
    )
    exploded = items.withColumn("n_before", F.explode(offsets))
    return exploded.withColumn("n_after", n_context - F.col("n_before"))


def _covered_positions(intervals: Column) -> Column:
    """Return the distinct positions covered by the sorted `intervals`.

    An interval is expanded no further than the start of the next if that one covers the rest.
    """

    def expand_interval(interval: Column, index: Column) -> Column:
        next_interval = F.get(intervals, index + 1)
        cutoff = F.when(
            next_interval["last"] >= interval["last"], next_interval["first"]
        )
        return F.sequence(interval["first"], F.least(interval["last"], cutoff))

    return F.sort_array(
        F.array_distinct(F.flatten(F.transform(intervals, expand_interval)))
    )


def _find_window_matches(doc_fingerprints: DataFrame, items: DataFrame) -> DataFrame:
    """Return `hit_words` and `item_ids` for each `row` that shares a window with the benchmark.

    Fingerprints are joined to their few distinct window alignments rather than to the items. This
    avoids a many-to-many join explosion on phrases common to many items and documents.
    """
    windows = _explode_windows(items)
    n_before = F.col("n_before")
    n_after = F.col("n_after")
    alignments = windows.select("span", "hash", n_before, n_after).distinct()
    items_by_window = windows.groupBy(_words_with_context()).agg(
        F.sort_array(F.collect_set("item_id")).alias("ids")
    )
    interval = F.struct(
        (F.col("at") - n_before).alias("first"),
        (F.col("at") + F.size("gram") + n_after - 1).alias("last"),
    )
    candidates = (
        doc_fingerprints.select("row", F.inline("fingerprints"))
        .join(alignments, ["span", "hash"])
        .filter((F.size("before") >= n_before) & (F.size("after") >= n_after))
        .select("row", interval.alias("stretch"), _words_with_context())
    )
    verified = skewed_join(candidates, items_by_window, "words")
    matches = verified.groupBy("row").agg(
        F.sort_array(F.collect_set("stretch")).alias("stretches"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("ids")))).alias(
            "item_ids"
        ),
    )
    return matches.select(
        "row", _covered_positions(F.col("stretches")).alias("hit_words"), "item_ids"
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: float = 5
) -> DataFrame:
    """Find the words in each document that match a window of a benchmark item (`item_id`, `text`).

    A window is `window` consecutive words of an item, or the whole item if it is shorter; see
    `TokenizedTexts` for tokenization. Returns one row per input row with `doc_id`, `identity`,
    `n_words`, the matched word positions `hit_words`, their count `n_hit`, the matching `item_ids`
    and a `contaminated` flag, set when matches exist and cover at least `min_percent` of the words.

    Null and empty texts have no words in either input, and an empty benchmark matches nothing.
    Items with a null id still match but are omitted from `item_ids`; duplicates are listed once.

    Document fingerprints are prefiltered with a Bloom filter of the benchmark's before the join.
    Document texts are read once and never shuffled, and the benchmark can be any size.
    """
    items = checkpoint_to_parquet(_item_fingerprints(benchmark, window))
    spans = {window, *items.agg(F.collect_set("span")).first()[0]}
    schemes = [scheme for scheme in _build_schemes(window) if scheme.span in spans]
    fingerprints = _compute_fingerprints(
        schemes, bloom.build_membership_filter(items.select("hash"))
    )
    doc_fingerprints = checkpoint_to_parquet(
        documents.select(document_key().alias("identity"), fingerprints).select(
            F.monotonically_increasing_id().alias("row"), "identity", "found.*"
        )
    )
    hit_words, item_ids = (
        F.coalesce(name, F.array()) for name in ("hit_words", "item_ids")
    )
    n_hit = F.size(hit_words).cast("long")
    return doc_fingerprints.join(
        _find_window_matches(doc_fingerprints, items), "row", "left"
    ).select(
        "identity.doc_id",
        "identity",
        "n_words",
        hit_words.alias("hit_words"),
        n_hit.alias("n_hit"),
        item_ids.alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: float = 5
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, leaving the other rows unchanged."""
    key_col = unique_column_name(documents, "leaked")
    results = find_contamination(documents, benchmark, window, min_percent)
    contaminated = checkpoint_to_parquet(
        results.filter("contaminated").select(F.col("identity").alias(key_col))
    )
    return documents.join(contaminated, document_key() == F.col(key_col), "anti")
