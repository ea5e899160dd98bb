"""Output workspace and default date parameters for queries."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import SparkSession

from meteolake.runtime import new_scratch_path
from meteolake.schemas import TableSpec
from meteolake.sources.lake import Lake
from meteolake.sources.table import CommitMetadata
from meteolake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Results never depend on the system clock. These defaults suit data captured in Q1 2024.
AS_OF = date(2024, 3, 31)
OUTLOOK_START = date(2024, 3, 28)

# Incremental load queries start with an initial load of the data ingested before these dates.
LAST_HISTORY_LOAD = date(2024, 3, 1)
LAST_FORECAST_LOAD = date(2024, 3, 20)
LAST_WEEKLY_REFRESH = date(2024, 3, 27)

# Train/test cutoff: models are trained on earlier dates and evaluated from this date onward.
FIRST_SCORED_DAY = date(2024, 3, 15)

_REPORTS = TableSpec("reports", (), {})


class Workspace:
    """A working directory containing a lake, a warehouse and query reports."""

    def __init__(self, spark: SparkSession, work_dir: str | None = None):
        self.folder = work_dir or new_scratch_path(spark, "work")
        self.lake = Lake(spark, self.path("lake"))
        self.warehouse = Warehouse(spark, self.path("warehouse"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def report(self, name: str, metrics: object) -> None:
        """Log and store summary metrics for a query result."""
        log.info("%s: %s", name, metrics)
        self.warehouse.table(_REPORTS).note({name: metrics})

    def reports(self) -> CommitMetadata:
        """Return the latest metrics for each report name."""
        return self.warehouse.table(_REPORTS).snapshot().notes
