import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meteolake.llm.queries import WORD_VOCABULARY
from meteolake.runtime import checkpoint_to_parquet
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    make_random_text,
    values,
)
from tests.llm.test_bpe import get_expected_token_row
from tests.support import make_df

FOOTER = make_random_text(77, 60)


@pytest.fixture
def folder(spark, tmp_path):
    labels_df = make_df(
        spark, "doc_id long, quality int", [(n, n % 2) for n in range(60)]
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark_df = make_df(
        spark, "item_id long, text string", [(1, make_random_text(88, 30))]
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def run_pipeline_stages(spark, rows, data_dir):
    documents_df = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    results = [documents_df]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == documents_df.dtypes
        results.append(checkpoint_to_parquet(stage(spark, results[-1], data_dir)))
    return results[1:]


def test_each_stage_produces_expected_output(spark, folder):
    high_quality = {
        n: "\n".join(
            make_random_text(f"{n}/{line}", 20 + 2 * n) for line in range(n % 3 + 1)
        )
        for n in range(1, 80, 2)
    }
    high_quality |= {n: f"{make_random_text(n, 80)}\n{FOOTER}" for n in range(100, 105)}
    high_quality |= {
        110: high_quality[1],
        111: high_quality[79] + " more",
        120: f"{make_random_text(120, 70)} {make_random_text(88, 30)}",
    }
    low_quality = {n: "BUY!! " * (n + 20) for n in range(0, 80, 2)}
    *filtered_dfs, encoded_df = run_pipeline_stages(
        spark, list((high_quality | low_quality).items()), folder
    )

    line_deduped = high_quality | {n: make_random_text(n, 80) for n in range(100, 104)}
    doc_deduped = {n: text for n, text in line_deduped.items() if n not in (110, 111)}
    decontaminated = {n: text for n, text in doc_deduped.items() if n != 120}
    for stage_df, texts in zip(
        filtered_dfs,
        (high_quality, line_deduped, doc_deduped, decontaminated),
        strict=True,
    ):
        expected = sort_rows((n, text, len(text)) for n, text in texts.items())
        assert values(stage_df, "doc_id", "text", "n_chars") == expected
    expected = sort_rows(
        (n, *get_expected_token_row(WORD_VOCABULARY, text)[:2])
        for n, text in decontaminated.items()
    )
    assert values(encoded_df, "doc_id", "n_tokens", "token_ids") == expected


@pytest.mark.parametrize(
    "rows, n_kept", [(make_edge_case_rows(), 9), ([], 0)], ids=["odd", "empty"]
)
def test_all_stages_handle_edge_case_and_empty_input(spark, folder, rows, n_kept):
    assert run_pipeline_stages(spark, rows, folder)[-1].count() == n_kept


def test_run_drops_low_quality_and_keeps_most_high_quality_documents(spark, corpus_dir):
    retained_ids = {
        doc_id for doc_id, in values(corpus_pipeline.run(spark, corpus_dir), "doc_id")
    }
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    low_quality_ids, high_quality_ids = (
        {row["doc_id"] for row in labels if row["quality"] == n} for n in (0, 1)
    )
    assert len(retained_ids & low_quality_ids) <= 0.05 * len(low_quality_ids) and len(
        retained_ids & high_quality_ids
    ) >= 0.75 * len(high_quality_ids)
