"""Streaming file sources for landing folders, where a collector writes captures as Parquet."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from meteolake.runtime import run_concurrently
from meteolake.sources.captures import Capture, Captures
from meteolake.sources.filesystem import Location
from meteolake.sources.splits import read_in_small_splits

DELIVERIES = 3
BATCH_BYTES = 16 * 2**30


def read_inbox(
    spark: SparkSession,
    capture: Capture,
    folder: str,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream the files that land under `folder`. Each is read once, so names must be unique.

    A backlog is processed in batches of about `batch_bytes`, oldest files first. Pass None to
    disable the limit.
    """

    def read_stream(session: SparkSession) -> DataFrame:
        reader = session.readStream.schema(capture.schema).option(
            "recursiveFileLookup", True
        )
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        return reader.parquet(folder)

    return read_in_small_splits(spark, read_stream)


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all data available since the checkpoint in `checkpoint_dir`, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _write_deliveries(
    captures: Captures, capture: Capture, folder: str, count: int
) -> None:
    """Split a table into up to `count` numbered folders, each a range of whole UTC arrival days."""
    days = captures.days(capture)
    starts = sorted(
        {days[len(days) * index // count] for index in range(count) if days}
    )
    stores = (
        replace(captures, start=start, end=end)
        for start, end in pairwise([*starts, captures.end])
    )
    write_tasks = (
        partial(store.read(capture).write.parquet, f"{folder}/{capture.name}/{index}")
        for index, store in enumerate(stores)
    )
    run_concurrently(captures.spark, *write_tasks)


def replay(
    captures: Captures,
    tables: Sequence[Capture],
    build_writer: Callable[..., DataStreamWriter],
    work_dir: str,
    n_deliveries: int = DELIVERIES,
    batch_bytes: int | None = BATCH_BYTES,
) -> None:
    """Replay captured tables through a streaming job in arrival order.

    `build_writer` takes one stream per table. The query stops after each delivery and resumes from
    its checkpoint for the next, simulating scheduled runs.
    """
    spark = captures.spark
    root = Location(captures.spark, work_dir)
    staging_dir = f"{root.path}/pending"
    run_concurrently(
        spark,
        *(
            partial(_write_deliveries, captures, t, staging_dir, n_deliveries)
            for t in tables
        ),
    )
    for index in range(n_deliveries):
        for table in tables:
            inbox = root / f"inbox/{table.name}"
            delivery = root / f"pending/{table.name}/{index}"
            inbox.make_folder()
            if delivery.exists():
                delivery.move_to(inbox / str(index))
        streams = (
            read_inbox(spark, t, f"{root.path}/inbox/{t.name}", batch_bytes)
            for t in tables
        )
        run_available_now(build_writer(*streams), f"{root.path}/progress")
