"""Test that larger inputs increase the task count rather than the split size."""

import pytest
from pyspark.sql import functions as F

from meteolake.sources import splits
from meteolake.sources.captures import FORECAST_RECORDS, Captures
from meteolake.streaming.inbox import run_available_now, read_inbox

SPLIT_BYTES = 2**15


@pytest.fixture
def folder(spark, tmp_path, monkeypatch):
    """Return a folder holding synthetic forecast lines in one Parquet file with many row groups."""
    monkeypatch.setattr(splits, "SPLIT_BYTES", SPLIT_BYTES)
    lines_df = spark.range(10_000, numPartitions=1).select(
        F.col("id").alias("line_id"),
        F.md5(F.col("id").cast("string")).alias("municipio"),
    )
    path = f"{tmp_path}/{FORECAST_RECORDS.name}.parquet"
    lines_df.write.option("parquet.block.size", SPLIT_BYTES // 2).parquet(path)
    return str(tmp_path)


def count_rows_per_task(df):
    return [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]


def test_captures_are_read_in_small_splits_without_changing_session_config(
    spark, folder
):
    original_conf = spark.conf.getAll
    df = Captures(spark, folder).read(FORECAST_RECORDS)
    row_counts = count_rows_per_task(df)
    assert sum(row_counts) == 10_000 and max(row_counts) < 2_500
    assert df.sparkSession is spark and spark.conf.getAll == original_conf


def test_micro_batches_are_read_in_small_splits(spark, folder, tmp_path_factory):
    row_counts = []
    stream = read_inbox(spark, FORECAST_RECORDS, folder)
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: row_counts.extend(count_rows_per_task(batch_df))
    )
    run_available_now(writer, str(tmp_path_factory.mktemp("progress")))
    assert sum(row_counts) == 10_000 and max(row_counts) < 2_500
