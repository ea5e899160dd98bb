"""Streaming ingestion of daily and monthly history.

These jobs keep their state in the target tables. Each row stores its arrival time, so late,
duplicate and out-of-order records are handled without a watermark that would drop data.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meteolake.operators import curate
from meteolake.operators.joins import broadcast_if_small
from meteolake.plans.refresh import refresh_history_rollups
from meteolake.runtime import run_concurrently
from meteolake.schemas import BASES, Dataset
from meteolake.sources.captures import CAPTURE_BY_DATASET
from meteolake.sources.warehouse import Warehouse


def merge_history_lines(
    warehouse: Warehouse, dataset: Dataset, lines: DataFrame
) -> None:
    """Merge a batch into `dias` or `meses`, keeping the latest row per key by arrival."""
    stations = broadcast_if_small(warehouse.read(BASES))
    rows = curate.curate_history(lines, stations, dataset, decode_first=True)
    rejects = curate.get_rejected_history(lines, stations, dataset)
    warehouse.load(dataset.table, lambda table: table.merge(rows, "newest"), rejects)


def stream_history(
    streams: Mapping[Dataset, DataFrame],
    warehouse: Warehouse,
    refresh_rollups: bool = True,
) -> DataStreamWriter:
    """Update the history tables, and by default their rollups, from streams of captured records.

    The streams run as one query so that their shared rollups have a single writer. Stations
    are reloaded from the warehouse for each batch.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        def merge_dataset(dataset: Dataset) -> None:
            records = batch.filter(F.col("dataset") == dataset.name)
            merge_history_lines(
                warehouse, dataset, CAPTURE_BY_DATASET[dataset].as_lines(records)
            )

        run_concurrently(
            warehouse.spark, *(partial(merge_dataset, dataset) for dataset in streams)
        )
        if refresh_rollups:
            refresh_history_rollups(warehouse)

    tagged = (
        df.withColumn("dataset", F.lit(dataset.name)) for dataset, df in streams.items()
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged
    )
    return combined.writeStream.foreachBatch(process_batch)
