"""Corpus pipeline: quality filtering, deduplication, decontamination and tokenization.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing `documents`,
`labels` and `benchmark`. All stages except the last preserve their input columns. See
`meteolake.llm` and the individual operators for how edge-case rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm import bpe, queries
from meteolake.llm.decontamination import drop_contaminated
from meteolake.llm.documents import limit_arrow_batch_size
from meteolake.llm.line_dedup import drop_repeated_lines
from meteolake.llm.quality_classifier import MIN_SCORE, quality_score
from meteolake.llm.similarity import deduplicate_by_class
from meteolake.runtime import checkpoint_to_parquet, repartition_for_parsing


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if there are no labels."""
    docs = repartition_for_parsing(limit_arrow_batch_size(docs))
    return docs.filter(
        quality_score(queries.fit_quality_model(docs, sf_dir)) >= MIN_SCORE
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents and update `n_chars`. Documents left empty are kept."""
    packed_docs = limit_arrow_batch_size(docs).select(
        "doc_id", "text", F.struct("*").alias("given")
    )
    updated_doc = F.col("given").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_doc = updated_doc.withField("n_chars", n_chars)
    document = F.when(F.col("n_dropped") > 0, updated_doc).otherwise(F.col("given"))
    return (
        drop_repeated_lines(packed_docs, keep="last")
        .select(document.alias("kept"))
        .select("kept.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return deduplicate_by_class(limit_arrow_batch_size(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark."""
    return drop_contaminated(
        limit_arrow_batch_size(docs), queries.read_table(spark, sf_dir, "benchmark")
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, token count, and digests of the ids and decoded text."""
    tokenizer = queries.load_tokenizer(queries.WORD_VOCABULARY)
    encoded = bpe.encode(limit_arrow_batch_size(docs), tokenizer, round_trip=True)
    return encoded.select("doc_id", *queries.token_digests(), "token_ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, checkpointing each to limit recomputation on executor loss."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
