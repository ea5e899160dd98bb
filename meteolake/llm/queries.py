"""Run each corpus operator on a directory of tables with its production settings.

The directory contains `documents`, `labels` and `benchmark` as `<name>.parquet`. Results contain
digests instead of texts and ids, so runs are cheap to store and compare.
"""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm import bpe
from meteolake.llm.additive_model import AdditiveModel
from meteolake.llm.decontamination import find_contamination
from meteolake.llm.documents import text_or_empty
from meteolake.llm.line_dedup import drop_repeated_lines
from meteolake.llm.packing import pack, write_packed
from meteolake.llm.pii import find_personal_data
from meteolake.llm.pii_labelers import ENTITY_TYPES
from meteolake.llm.quality_classifier import (
    MIN_SCORE,
    quality_score,
    train_quality_model,
)
from meteolake.llm.quality_rules import apply_rules
from meteolake.llm.sharding import assign_shards, equal_weights, rendezvous_shard
from meteolake.llm.similarity import jaccard_join
from meteolake.llm.tokenizer import Tokenizer
from meteolake.runtime import (
    new_scratch_path,
    checkpoint_to_parquet,
    repartition_for_parsing,
)

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_tokenizer(name: str, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the tokenizer file `name` from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return Tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL reference implementation of the query `name`."""
    return (files("meteolake.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def held_out() -> Column:
    """Flag the 20% of ids held out from training for evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def fit_quality_model(documents: DataFrame, folder: str) -> AdditiveModel:
    labels = read_table(documents.sparkSession, folder, "labels")
    return train_quality_model(documents, labels.filter(~held_out()))


def token_digests() -> list[Column]:
    """Return the token count and digest columns for the round-trip output of `bpe.encode`."""
    digests = {"ids_sha256": "token_ids", "decoded_sha256": "decoded"}
    return [
        F.col("n_tokens"),
        *(F.sha2(column, 256).alias(name) for name, column in digests.items()),
    ]


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_for_parsing(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def rendezvous_shards(spark: SparkSession, folder: str, n_shards: int = 8) -> DataFrame:
    """Return each document's shard and slot, plus its shard after scaling to `n_shards + 1`."""
    metadata = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    weights = equal_weights(n_shards)
    expanded_weights = equal_weights(n_shards + 1)
    sharded = assign_shards(
        checkpoint_to_parquet(metadata), weights, then_by=("text_crc32", "size")
    )
    return sharded.withColumn(
        "grown_shard", rendezvous_shard("doc_id", expanded_weights)
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap, with a count and digest of the matched items."""
    contamination = find_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def jaccard_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class and link count (word 5-gram Jaccard >= 0.8)."""
    joined = jaccard_join(_read_documents(spark, folder))
    return joined.select("doc_id", "class_id", "n_links")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and rule results. `base_failed` means too short or repetitive."""
    base_failed = F.arrays_overlap("broken_rules", F.lit(["length", "repeated_words"]))
    return apply_rules(_read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def packed_sequences(
    spark: SparkSession,
    folder: str,
    tokenizer_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Pack all documents into 2,048-token training sequences, write to `output` and read back."""
    tokenizer = load_tokenizer(BYTE_VOCABULARY, tokenizer_dir)
    packed = pack(read_table(spark, folder, "documents"), tokenizer)
    return write_packed(packed, output or new_scratch_path(spark, "packed"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans. The counts and digest cover only spans marked `certain`."""

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(name: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == name)).cast(
            "long"
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(_read_documents(spark, folder)).select(
        "doc_id",
        *(
            count_spans(entity.name).alias(f"n_{entity.name}")
            for entity in ENTITY_TYPES
            if entity.certain
        ),
        F.sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = load_tokenizer(WORD_VOCABULARY, tokenizer_dir)
    encoded = bpe.encode(_read_documents(spark, folder), tokenizer, round_trip=True)
    return encoded.select("doc_id", *token_digests())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted quality score and whether it meets `MIN_SCORE`."""
    model = fit_quality_model(documents := _read_documents(spark, folder), folder)
    scored = documents.select(
        "doc_id", held_out().alias("held_out"), quality_score(model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines (keep last) and return line counts and a digest of each remaining text."""
    return drop_repeated_lines(_read_documents(spark, folder), keep="last").select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )
