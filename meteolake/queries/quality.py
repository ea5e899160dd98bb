"""Data quality reports for the captured records."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators import quality
from meteolake.queries.workspace import Workspace
from meteolake.runtime import checkpoint
from meteolake.schemas import FORECASTS, HISTORY, STATIONS, Dataset
from meteolake.sources.captures import STATION_INVENTORY, Captures


def _union_dataset_reports(
    datasets: Sequence[Dataset], build_report: Callable[[Dataset], DataFrame]
) -> DataFrame:
    report_dfs = (
        build_report(d).select(F.lit(d.name).alias("dataset"), "*") for d in datasets
    )
    return reduce(DataFrame.unionByName, report_dfs)


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and monthly records that reference an unknown station, with the reason."""
    captures = Captures(spark, data_dir)
    stations_df = captures.lines(STATIONS)
    return _union_dataset_reports(
        HISTORY, lambda d: quality.find_orphans(captures.lines(d), stations_df)
    )


def check_constraints(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count key, type and referential integrity violations, and report each table's status."""
    captures = Captures(spark, data_dir)
    inventory_df = STATION_INVENTORY.as_lines(captures.read(STATION_INVENTORY))
    table_checks = [
        quality.check_stations(inventory_df, captures.lookups.keys()),
        *(
            quality.check_history(captures.lines(d), captures.stations(), d)
            for d in HISTORY
        ),
        quality.check_forecasts(captures.lines(FORECASTS)),
    ]
    checks_df = checkpoint(reduce(DataFrame.unionByName, table_checks))
    Workspace(spark, work_dir).report("verdicts", quality.verdicts(checks_df))
    return checks_df


def profile_raw_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile non-numeric values in numeric fields to help detect new tokens."""
    captures = Captures(spark, data_dir)
    return _union_dataset_reports(
        (*HISTORY, FORECASTS),
        lambda d: quality.profile_raw_tokens(captures.lines(d), d),
    )


def implausible_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily observations that are physically impossible or spike relative to nearby days."""
    return quality.implausible_observations(Captures(spark, data_dir).daily())
