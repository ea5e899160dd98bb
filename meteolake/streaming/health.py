"""Hourly health metrics for monitoring an ongoing collection of historical data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meteolake.functions.dates import utc_day, utc_hour
from meteolake.plans.refresh import refresh_partitions
from meteolake.schemas import TableSpec, parse_ddl
from meteolake.sources.payloads import OUTCOMES, classify_responses
from meteolake.sources.warehouse import Warehouse


def _day_partition() -> Column:
    return utc_day(F.col("hour_start"))


RESPONSE_LEDGER = TableSpec(
    "response_ledger",
    key=("hour_start", "response_id"),
    types=parse_ddl(
        "hour_start timestamp, response_id bigint, dataset string, outcome string, n_records int"
    ),
    partition_by=_day_partition,
)

COLLECTION_HEALTH = TableSpec(
    "collection_health",
    key=("dataset", "hour_start"),
    types=parse_ddl(
        """dataset string, hour_start timestamp,
        n_ok bigint, n_empty bigint, n_throttled bigint, n_failed bigint, n_records bigint"""
    ),
    partition_by=_day_partition,
)


def hourly_health(ledger: DataFrame) -> DataFrame:
    """Count responses by outcome and sum their record counts for each dataset and hour."""
    return ledger.groupBy(*COLLECTION_HEALTH.key).agg(
        *(F.count_if(F.col("outcome") == name).alias(f"n_{name}") for name in OUTCOMES),
        F.coalesce(F.sum("n_records"), F.lit(0)).alias("n_records"),
    )


def stream_collection_health(
    stream: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Update the `collection_health` table from a stream of captured responses.

    Duplicates can arrive arbitrarily late, so streaming deduplication would need unbounded state.
    Response IDs are stored in a ledger table instead, and a batch reads only the affected days.
    """

    def process_batch(entries: DataFrame, _batch_id: int) -> None:
        ledger = warehouse.table(RESPONSE_LEDGER)
        ledger.insert_new(entries.distinct(), known_unique=True)
        refresh_partitions(ledger, warehouse.table(COLLECTION_HEALTH), hourly_health)

    entries = classify_responses(stream).withColumns(
        {
            "hour_start": utc_hour(F.col("fetched_at")),
            "n_records": F.array_size("records"),
        }
    )
    return entries.select(*RESPONSE_LEDGER.columns).writeStream.foreachBatch(
        process_batch
    )
