"""A directory of keyed tables, with quarantine tables for rejected records."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.dates import utc_day
from meteolake.runtime import meanwhile
from meteolake.schemas import ARRIVAL, TableSpec, parse_ddl
from meteolake.sources.filesystem import Location
from meteolake.sources.table import Table, WriteResult


def _landing_month() -> Column:
    month = F.trunc(utc_day(F.col("landed_at")), "month")
    return F.coalesce(month.cast("string"), F.lit("undated"))


_QUARANTINE = TableSpec(
    "quarantine",
    key=("source_id", "reason", "line"),
    types=parse_ddl(
        "source_id bigint, landed_at timestamp, reason string, line string"
    ),
    partition_by=_landing_month,
)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    def table(self, spec: TableSpec) -> Table:
        return Table(self.root, spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table's current rows. Returns an empty DataFrame if it was never written."""
        return self.table(spec).read()

    def load(
        self,
        spec: TableSpec,
        merge_fn: Callable[[Table], WriteResult],
        rejects: DataFrame,
    ) -> tuple[WriteResult, int]:
        """Merge into a table and quarantine rejects. Returns the write result and new reject count.

        Both writes run concurrently, but the table commits last. Loaded years are never read again,
        so their rejects must be persisted first.
        """
        with meanwhile(
            self.spark, lambda: self.quarantine(spec.name, rejects)
        ) as future:
            return merge_fn(self.table(spec).after(future.result)), future.result()

    def quarantine(self, name: str, rejects: DataFrame) -> int:
        """Store rejects as JSON with their `reason` and arrival. Returns the number inserted.

        Records already quarantined for the same reason by an earlier run are skipped.
        """
        payload_cols = [
            column for column in rejects.columns if column not in ("reason", ARRIVAL)
        ]
        entries = rejects.select(
            f"{ARRIVAL}.source_id",
            f"{ARRIVAL}.landed_at",
            "reason",
            F.to_json(F.struct(*payload_cols), {"timeZone": "UTC"}).alias("line"),
        )
        return (
            self._quarantine_table(name)
            .insert_new(entries.distinct(), known_unique=True)
            .n_rows
        )

    def quarantined(self, name: str) -> DataFrame:
        """Read the records quarantined under `name`. `load` uses the target table's name."""
        return self._quarantine_table(name).read()

    def _quarantine_table(self, name: str) -> Table:
        return self.table(replace(_QUARANTINE, name=f"{_QUARANTINE.name}/{name}"))
