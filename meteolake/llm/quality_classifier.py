"""Score text quality with an additive model whose lookup tables explain low scores."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from meteolake.llm.documents import as_bytes, apply_text_udf
from meteolake.llm.words import TokenizedTexts, stop_words

MIN_SCORE = 0.3
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "sentence_marks": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&|<>=_~^\\/{}[]",
    "beyond_ascii": bytes(range(128, 256)),
}
FEATURES = (
    *_BYTE_CLASSES,
    "n_words",
    "word_length",
    "stop_words",
    "distinct_words",
    "top_word",
    "distinct_trigrams",
    "words_per_line",
    "distinct_lines",
    "finished_lines",
)


def _distinct_and_top_counts(
    text_idx: np.ndarray, hashes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hash count and the number of repeats of its most frequent hash."""
    keys, counts = np.unique(
        text_idx << 40 | (hashes >> 24).view(np.int64), return_counts=True
    )
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, keys >> 40, counts - 1)
    return np.bincount(keys >> 40, minlength=n_texts), max_repeats


def _line_counts(text: bytes) -> tuple[int, int, int]:
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    return (
        len(lines),
        len(set(lines)),
        sum(line.endswith((b".", b"?", b'"')) for line in lines),
    )


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute `FEATURES` over full texts, one row per text. Most are ratios, with 0/0 taken as 0."""
    raw_texts = as_bytes(texts)
    words = TokenizedTexts(raw_texts)
    n_texts = len(raw_texts)
    byte_counts = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in raw_texts]
    )
    n_lines, n_distinct_lines, n_punctuated_lines = np.array(
        list(map(_line_counts, raw_texts))
    ).T
    stop_hashes = TokenizedTexts([" ".join(stop_words()).encode()]).hashes
    is_stop = pc.is_in(words.hashes, pa.array(stop_hashes)).to_numpy(
        zero_copy_only=False
    )
    n_distinct_words, n_top_word_repeats = _distinct_and_top_counts(
        words.owners, words.hashes, n_texts
    )
    trigram_starts = words.fitting(3)
    n_distinct_trigrams, _ = _distinct_and_top_counts(
        words.owners[trigram_starts], words.grams(3)[trigram_starts], n_texts
    )
    ratios = {
        name: (byte_counts[:, list(byte_values)].sum(axis=1), byte_counts.sum(axis=1))
        for name, byte_values in _BYTE_CLASSES.items()
    } | {
        "n_words": (words.counts, 1),
        "word_length": (
            np.bincount(words.owners, words.lengths, n_texts),
            words.counts,
        ),
        "stop_words": (
            np.bincount(words.owners[is_stop], minlength=n_texts),
            words.counts,
        ),
        "distinct_words": (n_distinct_words, words.counts),
        "top_word": (n_top_word_repeats, words.counts),
        "distinct_trigrams": (
            n_distinct_trigrams + np.minimum(words.counts, 2),
            words.counts,
        ),
        "words_per_line": (words.counts, n_lines),
        "distinct_lines": (n_distinct_lines, n_lines),
        "finished_lines": (n_punctuated_lines, n_lines),
    }
    return np.column_stack(
        [ratios[name][0] / np.maximum(ratios[name][1], 1) for name in FEATURES]
    )


def _feature_lists(texts: pa.Array) -> pa.Array:
    offsets = np.arange(len(texts) + 1) * len(FEATURES)
    return pa.ListArray.from_arrays(offsets, text_features(texts).ravel())


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    params: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit a model to `labels` (`doc_id`, `quality` of 0 or 1) using only text features.

    Training samples the `max_rows` labelled documents with the lowest id hashes, which bounds the
    data broadcast and collected. Labels with a null id, no matching document or a value other than
    0 or 1 are ignored, and labels for the same id are averaged. With no labels, all scores are 0.5.
    """
    id_hash = F.xxhash64("doc_id")
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", "quality"
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    matched_labels = mean_labels.join(documents.select("doc_id").distinct(), "doc_id")
    sample = matched_labels.orderBy(id_hash, "doc_id").limit(max_rows)
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    features = apply_text_udf(_feature_lists, "array<double>").alias("features")
    examples = labelled.select("doc_id", "label", features).distinct()
    training_table = (
        examples.orderBy(id_hash, "doc_id", "features").limit(max_rows).toArrow()
    )
    feature_matrix = (
        pc.list_flatten(training_table["features"])
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        feature_matrix, training_table["label"].to_numpy(), params
    )


def quality_score(model: AdditiveModel) -> Column:
    """Return the probability that `text` is high quality. Deterministic; null scores as empty."""
    return apply_text_udf(
        lambda texts: pa.array(model.chance(text_features(texts))), "double"
    )
