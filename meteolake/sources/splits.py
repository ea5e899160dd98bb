"""Read highly compressed Parquet in input splits small enough to sort or aggregate in memory."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from meteolake.runtime import empty_dataframe
from meteolake.schemas import to_ddl

# A weather record takes about 10 bytes in Parquet and 300 during a sort, so Spark's default
# 128 MB split would expand to roughly 4 GB in memory.
SPLIT_BYTES = 16 * 2**20
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


@lru_cache(maxsize=8)
def _get_reader_session(
    spark: SparkSession, _settings: str, split_bytes: int
) -> SparkSession:
    """Return a session configured like `spark`, with its split size capped at `split_bytes`.

    `_settings` is only used in the cache key, so a configuration change creates a new session.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    session.conf.set(
        _SPLIT_SETTING, min(split_bytes, parse_bytes(spark.conf.get(_SPLIT_SETTING)))
    )
    return session


def read_in_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Run `read` with each task's input limited to `SPLIT_BYTES` or a single row group.

    Spark takes the split size from the session that opened the files, so a separate session reads
    them and the result is rebound to `spark`, leaving its configuration unchanged.
    """
    df = read(
        _get_reader_session(
            spark, spark._jsparkSession.conf().getAll().toString(), SPLIT_BYTES
        )
    )
    if not df.isStreaming:
        return empty_dataframe(spark, to_ddl(dict(df.dtypes))).union(df)
    view_name = f"stream_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
