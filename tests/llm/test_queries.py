"""Run every per-document query against edge-case and empty Parquet tables."""

import pytest
from pyspark.sql import functions as F

from meteolake.llm import queries
from meteolake.runtime import run_concurrently
from tests.llm.support import make_documents_df, make_edge_case_rows, sort_rows
from tests.support import make_df

PER_DOCUMENT_QUERIES = (
    queries.rendezvous_shards,
    queries.benchmark_contamination,
    queries.jaccard_classes,
    queries.quality_rules,
    queries.personal_data,
    queries.bpe_round_trip,
    queries.quality_scores,
    queries.line_dedup,
)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_returns_one_row_per_document_without_unexpected_nulls(spark, tmp_path, rows):
    documents_df = make_documents_df(spark, rows)
    tables = {
        "documents": documents_df,
        "labels": documents_df.withColumn("quality", (F.col("doc_id") % 2).cast("int")),
        "benchmark": make_df(spark, "item_id long, text string", rows[:6]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    tasks = (
        lambda query=query: query(spark, str(tmp_path)).toArrow()
        for query in PER_DOCUMENT_QUERIES
    )
    for result in run_concurrently(spark, *tasks):
        assert sort_rows(result["doc_id"].to_pylist()) == sort_rows(
            doc_id for doc_id, _ in rows
        )
        assert {name for name in result.column_names if result[name].null_count} <= {
            "doc_id",
            "class_id",
        }
