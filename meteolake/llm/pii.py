"""Weakly supervised PII detection using only built-in Spark functions.

Regexes extract candidate spans, and the labelers in `pii_labelers` vote on each. Spark counts the
candidates per feature vector. From those counts, expectation-maximisation estimates each labeler's
accuracy, and its soft labels train a span classifier, which is applied as a column expression.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.llm.documents import text_or_empty
from meteolake.llm.pii_labelers import (
    CONTEXT_CHARS,
    ENTITY_TYPES,
    LABELERS,
    EntityType,
    apply_labelers,
)
from meteolake.llm.weak_supervision import estimate_labels, fit_logistic
from meteolake.runtime import checkpoint_to_parquet

_LENGTH_CLASSES = 6
# Cardinality of each feature: the entity type, each vote, the length bucket, whether the span is
# all digits, and whether it follows a colon, an equals sign or a quote. Their product, under
# 60,000, bounds the number of rows that training collects to the driver.
_FEATURE_CARDINALITIES = (
    len(ENTITY_TYPES),
    *[3] * len(LABELERS),
    _LENGTH_CLASSES,
    2,
    2,
)
_WEIGHT_OFFSETS = np.cumsum((0, *_FEATURE_CARDINALITIES[:-1]))


class SpanClassifier(NamedTuple):
    """Logistic model with one weight per feature value, plus each labeler's estimated accuracy."""

    reliabilities: dict[str, float]
    weights: list[float]

    def chance(self, features: Column) -> Column:
        weight_tables = np.split(self.weights, _WEIGHT_OFFSETS[1:])
        terms = (
            F.get(F.lit(table.tolist()), features[i])
            for i, table in enumerate(weight_tables)
        )
        return 1 / (1 + F.exp(-sum(terms)))


def _extract_candidates(
    type_id: int, entity_type: EntityType, triggered: Column
) -> Column:
    """Extract an entity type's candidate spans and the unmatched text around them."""
    spans = F.regexp_extract_all("text", F.lit(entity_type.candidates), 0).alias(
        "spans"
    )
    gaps = F.split("text", entity_type.candidates).alias("gaps")
    matches = F.struct(F.lit(type_id).alias("kind"), spans, gaps)
    return F.when(triggered & F.col("text").rlike(entity_type.candidates), matches)


def _build_span_features(
    span: Column, left_context: Column, right_context: Column
) -> Column:
    votes_by_type = (
        F.when(
            F.col("kind") == type_id,
            apply_labelers(entity_type, span, left_context, right_context),
        )
        for type_id, entity_type in enumerate(ENTITY_TYPES)
    )
    shape_features = F.array(
        F.least(F.log2(F.length(span)).cast("int"), F.lit(_LENGTH_CLASSES - 1)),
        span.rlike(r"\A[0-9]++\z").cast("int"),
        left_context.rlike(r"""[:="'] ?\z""").cast("int"),
    )
    encoded_votes = F.transform(F.coalesce(*votes_by_type), lambda vote: vote + 1)
    return F.concat(F.array("kind"), encoded_votes, shape_features)


def _explode_structs_outer(df: DataFrame, structs: Column) -> DataFrame:
    """Explode a struct array and flatten its fields. A null or empty array yields null fields."""
    return (
        df.withColumn("entry", F.explode_outer(structs))
        .select("*", "entry.*")
        .drop("entry")
    )


def label_candidates(documents: DataFrame) -> DataFrame:
    """Checkpoint one row of features (`evidence`) per candidate, or nulls for a text with none.

    No text is stored, only the candidate's `length` and the `gap` since the previous candidate.
    """
    triggers = sorted({entity_type.trigger for entity_type in ENTITY_TYPES})
    texts = documents.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        text_or_empty().alias("text"),
        F.array(*(text_or_empty().rlike(trigger) for trigger in triggers)).alias(
            "triggered"
        ),
    )
    matches = (
        _extract_candidates(
            type_id,
            entity_type,
            F.col("triggered")[triggers.index(entity_type.trigger)],
        )
        for type_id, entity_type in enumerate(ENTITY_TYPES)
    )
    matches_by_type = _explode_structs_outer(texts, F.array_compact(F.array(*matches)))

    def add_context(span: Column, index: Column) -> Column:
        left_gap = F.col("gaps")[index]
        right_gap = F.col("gaps")[index + 1]
        return F.struct(
            index.alias("place"),
            span.alias("span"),
            F.length(left_gap).alias("gap"),
            F.right(left_gap, F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(right_gap, F.lit(CONTEXT_CHARS)).alias("after"),
        )

    spans = _explode_structs_outer(matches_by_type, F.transform("spans", add_context))
    features = _build_span_features(*map(F.col, ("span", "before", "after"))).alias(
        "evidence"
    )
    length = F.length("span").alias("length")
    return checkpoint_to_parquet(
        spans.select("row", "doc_id", "kind", "place", "gap", length, features)
    )


def train_classifier(candidates: DataFrame) -> SpanClassifier:
    """Train a span classifier on the labeler votes in all rows from `label_candidates`."""
    count_rows = sorted(
        candidates.dropna(subset="evidence").groupBy("evidence").count().collect()
    )
    features = np.array([row["evidence"] for row in count_rows], int).reshape(
        -1, len(_FEATURE_CARDINALITIES)
    )
    counts = np.array([row["count"] for row in count_rows], float)
    votes = features[:, 1 : len(LABELERS) + 1] - 1
    accuracy, soft_labels = estimate_labels(votes, features[:, 0], counts)
    one_hot = np.zeros((len(features), sum(_FEATURE_CARDINALITIES)))
    np.put_along_axis(one_hot, features + _WEIGHT_OFFSETS, 1, axis=1)
    weights = fit_logistic(one_hot, soft_labels, counts)
    return SpanClassifier(dict(zip(LABELERS, accuracy.tolist())), weights.tolist())


def _score_candidates(
    candidates: DataFrame, classifier: SpanClassifier, min_probability: float
) -> DataFrame:
    """Add `start` and `end` offsets, the probability (`chance`), and `certain` and `likely` flags."""
    type_window = Window.partitionBy("row", "kind").orderBy("place")
    end = F.sum(F.col("gap") + F.col("length")).over(type_window)
    votes = {
        name: F.col("evidence")[index + 1] - 1 for index, name in enumerate(LABELERS)
    }
    is_rule_based = F.col("kind").isin(
        [
            type_id
            for type_id, entity_type in enumerate(ENTITY_TYPES)
            if entity_type.certain
        ]
    )
    probability = classifier.chance(F.col("evidence"))
    return candidates.repartition("row").withColumns(
        {
            "start": end - F.col("length"),
            "end": end,
            "chance": probability,
            "certain": is_rule_based & (votes["format"] > 0) & (votes["checksum"] >= 0),
            "likely": ~is_rule_based
            & (F.greatest(*votes.values()) > 0)
            & (probability >= min_probability),
        }
    )


def _overlaps_certain() -> Column:
    def cumulative_window(order: Column) -> Window:
        return Window.partitionBy("row").orderBy(order)

    max_end = F.max(F.when(F.col("certain"), F.col("end"))).over(
        cumulative_window(F.asc("start"))
    )
    next_start = F.min(F.when(F.col("certain"), F.col("start"))).over(
        cumulative_window(F.desc("start"))
    )
    return F.coalesce(
        (max_end > F.col("start")) | (next_start < F.col("end")), F.lit(False)
    )


def find_personal_data(
    documents: DataFrame,
    classifier: SpanClassifier | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's `doc_id` and PII `spans` (`kind`, `start`, `end`, `certain`, `chance`).

    Offsets are in code points and end-exclusive. Spans are sorted in `ENTITY_TYPES` order, then by
    start. Well-formed emails, IP addresses, cards and international phone numbers are `certain` and
    always reported. The classifier, trained on these documents by default, adds spans of other
    types that reach `min_probability` and overlap no `certain` span. Null or empty text has none.
    """
    candidates = label_candidates(documents)
    scored = _score_candidates(
        candidates, classifier or train_classifier(candidates), min_probability
    )
    is_pii = F.col("certain") | (F.col("likely") & ~_overlaps_certain())
    span = F.when(is_pii, F.struct("kind", "start", "end", "certain", "chance"))
    type_names = F.lit([entity_type.name for entity_type in ENTITY_TYPES])
    named_spans = F.transform(
        F.sort_array(F.collect_list("span")),
        lambda s: s.withField("kind", type_names[s["kind"]]),
    )
    by_row = scored.withColumn("span", span).groupBy("row", "doc_id")
    return by_row.agg(named_spans.alias("spans")).drop("row")
