import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteolake.llm import queries
from meteolake.llm.additive_model import BoostingParams, fit_additive_model
from meteolake.llm.quality_classifier import quality_score, train_quality_model
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    values,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id long, quality int"


def test_pairwise_terms_learn_feature_interactions():
    features = np.random.default_rng(1).normal(size=(4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def fit_and_evaluate(params):
        model = fit_additive_model(features[:3000], labels[:3000], params)
        return model, ((model.chance(features[3000:]) > 0.5) == labels[3000:]).mean()

    model, accuracy = fit_and_evaluate(BoostingParams(n_pairs=1))
    assert model.terms[-1].features == (1, 3) and accuracy > 0.95
    assert fit_and_evaluate(BoostingParams(n_pairs=0))[1] < 0.6


def test_single_feature_term_learns_non_monotonic_function():
    feature = np.linspace(-3, 3, 600)[:, None]
    model = fit_additive_model(feature, (np.abs(feature[:, 0]) < 1).astype(float))
    assert model.chance(np.array([[-9], [0], [9]])) == pytest.approx(
        [0, 1, 0], abs=0.02
    )


def test_handles_edge_case_rows_and_invalid_labels(spark):
    rows = [
        (n, make_random_text(n, 80) if n % 2 else "BUY!! " * (n + 20))
        for n in range(100)
    ] + make_edge_case_rows()
    labels = [(n, n % 2) for n in range(60)] * 2 + [
        (None, 0),
        (61, None),
        (63, 7),
        (5000, 0),
    ]
    labels += [(900, 0), (907, 0), (907, 1)]
    documents_df = make_documents_df(spark, rows)
    model = train_quality_model(
        documents_df, make_df(spark, LABELS_SCHEMA, labels), max_rows=50
    )
    scored_rows = values(
        documents_df, "doc_id", "text", quality_score(model).alias("found")
    )
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, _, score in scored_rows
    )
    assert all(round(score) == n % 2 for n, _, score in scored_rows if n in range(100))
    assert len({score for _, text, score in scored_rows if not text}) == 1


@pytest.mark.parametrize("rows, labels", [([], [(1, 1)]), ([(1, "a"), (2, None)], [])])
def test_score_defaults_to_half_without_training_examples(spark, rows, labels):
    documents_df = make_documents_df(spark, rows)
    model = train_quality_model(documents_df, make_df(spark, LABELS_SCHEMA, labels))
    assert values(documents_df, quality_score(model)) == [(0.5,)] * len(rows)


def test_query_is_accurate_on_holdout_without_label_leakage(
    spark, corpus_dir, corpus, tmp_path
):
    labels_df = queries.read_table(spark, corpus_dir, "labels")
    scored_df = queries.quality_scores(spark, corpus_dir)
    holdout_rows = values(
        scored_df.filter("held_out").join(labels_df, "doc_id"), "predicted", "quality"
    )
    assert (
        np.mean([predicted == quality for predicted, quality in holdout_rows]) >= 0.97
    )

    flipped_quality = F.when(queries.held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    make_documents_df(spark, corpus).write.parquet(f"{tmp_path}/documents.parquet")
    results = values(queries.quality_scores(spark, str(tmp_path)), "*")
    assert results == values(scored_df, "*")
    for doc_id, is_holdout, score, predicted in results:
        assert is_holdout == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert predicted == (score >= 0.3)
