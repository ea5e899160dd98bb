"""Session setup, shared scratch storage and utilities for running Spark jobs."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote, urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.sources.filesystem import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SPLIT_BYTES = 128 * 2**20
_PARSE_PARTITION_BYTES = 2 * 2**20
_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The JVM won't JIT-compile larger methods, and one that decodes 38 columns would be larger.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site of every column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. Results don't depend on its config."""
    builder = SparkSession.builder.appName("meteolake").config(
        map=_DEFAULT_SPARK_CONF | dict(conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="meteolake-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the data survives executor loss."""
    sc = rows.sparkSession.sparkContext
    shared_dir = get_shared_folder(rows.sparkSession)
    # Spark only applies the setting automatically if it was present at session startup.
    if urlsplit(shared_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` as Parquet files so that Spark has accurate size statistics.

    Use this in iterative jobs. A regular checkpoint retains the size estimate, which every join
    multiplies, until computing the estimate takes longer than the job itself.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_struct = F.lit(None).cast(f"struct<{schema}>").alias("row")
    return spark.range(1).select(null_struct).select("row.*").limit(0)


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the task count for stages whose cost is not proportional to input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition documents across all cores for parsing if they come from a few small files.

    Markup compresses so well that a single input split can take minutes to parse. Input that
    already uses every core is returned unchanged to avoid a shuffle.
    """
    spark, files = df.sparkSession, df.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < n_cores:
        return df
    n_bytes = sum(Location(spark, unquote(file)).size() for file in files)
    return df.repartition(n_cores) if n_bytes < n_cores * _SPLIT_BYTES else df


def repartition_by_size(df: DataFrame) -> DataFrame:
    """Repartition documents in proportion to input size, for jobs that persist the parsed output.

    Parsed markup is about 50 times its size on disk. Partitions must therefore be much smaller
    than an input split, and may be smaller than a row group, which only a shuffle can divide.
    """
    spark = df.sparkSession
    n_bytes = sum(Location(spark, unquote(file)).size() for file in df.inputFiles())
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_bytes // _PARSE_PARTITION_BYTES
    )
    return df.repartition(n_partitions) if n_bytes else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, waiting for all before raising the first failure."""
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], Any]) -> Iterator[Future]:
    """Run an action in a background thread, yield its future and wait for it on exit."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(action))
