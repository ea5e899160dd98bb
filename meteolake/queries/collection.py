"""Queries that land captured data in the raw lake and plan the next requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators import coverage
from meteolake.plans import collect
from meteolake.queries.workspace import AS_OF, Workspace
from meteolake.runtime import checkpoint, run_concurrently
from meteolake.schemas import DAILY, FIRST_YEAR, FORECASTS, HISTORY, MONTHLY, STATIONS
from meteolake.sources import bulletins, payloads, selectors
from meteolake.sources.captures import (
    API_RESPONSES,
    FORECAST_DOCS,
    LAKE_FILES,
    SELECTOR_PAGES,
    Captures,
)
from meteolake.sources.csv import export_csv
from meteolake.sources.uploads import restore_lake


def collect_stations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Convert and land the latest station inventory, and return the lake's rows."""
    lake = Workspace(spark, work_dir).lake
    collect.collect_stations(lake, Captures(spark, data_dir).lines(STATIONS))
    return lake.read(STATIONS)


def collect_daily_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Land the daily-history responses by station and year, and return the lake's rows."""
    lake = Workspace(spark, work_dir).lake
    collect.collect_history(
        lake, Captures(spark, data_dir).read(API_RESPONSES), [DAILY]
    )
    return lake.read(DAILY)


def collect_monthly_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Land the monthly-history responses by station and year, and return the lake's rows."""
    lake = Workspace(spark, work_dir).lake
    collect.collect_history(
        lake, Captures(spark, data_dir).read(API_RESPONSES), [MONTHLY]
    )
    return lake.read(MONTHLY)


def collect_forecasts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Land the forecast documents by issue time and province, and return the lake's rows."""
    lake = Workspace(spark, work_dir).lake
    collect.collect_forecasts(lake, Captures(spark, data_dir).read(FORECAST_DOCS))
    return lake.read(FORECASTS)


def resume_history_collection(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Restore the lake, resume the interrupted collection, and report on each station-year."""
    captures = Captures(spark, data_dir)
    root = Workspace(spark, work_dir).path("lake")
    lake = restore_lake(captures.read(LAKE_FILES), root, HISTORY)
    return collect.resume_history(lake, captures.read(API_RESPONSES), as_of)


def archive_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive the first source document of each forecast, and return their sizes and checksums."""
    lake = Workspace(spark, work_dir).lake
    parsed = bulletins.parse_documents(Captures(spark, data_dir).read(FORECAST_DOCS))
    collect.archive_documents(lake, bulletins.usable_documents(parsed))
    metadata_cols = {
        "n_bytes": F.octet_length("source").cast("bigint"),
        "sha256": F.sha2("source", 256),
    }
    return lake.control.read(collect.ARCHIVE).withColumns(metadata_cols).drop("source")


def record_coverage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert and return the station-years that have a feed response, including empty responses."""
    table = Workspace(spark, work_dir).lake.control.table(coverage.COVERAGE)
    parsed = payloads.parse_responses(Captures(spark, data_dir).read(API_RESPONSES))
    table.merge(coverage.record_coverage(parsed), "newest")
    return table.read()


def missing_station_years(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Return the station-years the next collection must request, based on the lake's upload log."""
    captures = Captures(spark, data_dir)
    covered = coverage.years_with_files(captures.read(LAKE_FILES))
    return coverage.missing_station_years(
        captures.stations(), covered, as_of, first_year
    )


def coalesce_gaps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Return the multi-year requests that backfill missing daily data, and export them as CSV."""
    missing = missing_station_years(spark, data_dir, as_of).filter(
        F.col("dataset") == DAILY.name
    )
    requests = checkpoint(coverage.coalesce_gaps(missing, as_of))
    export_csv(requests, Workspace(spark, work_dir).path("history_requests"))
    return requests


def plan_forecast_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, day: date = AS_OF
) -> DataFrame:
    """Return every listed municipality and whether its forecast has been fetched on `day`.

    Also exports the pending requests and the listed provinces with no municipalities as CSV.
    """
    captures = Captures(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    pages = captures.read(SELECTOR_PAGES).filter(F.col("fmt") == "html")
    provinces = selectors.extract_province_codes(selectors.province_listings(pages))
    municipalities = selectors.extract_municipality_codes(
        selectors.municipality_listings(pages)
    )
    targets = provinces.select("provincia").join(municipalities, "provincia", "left")
    parsed = bulletins.parse_documents(captures.read(FORECAST_DOCS))
    plan = checkpoint(coverage.plan_forecast_requests(targets, parsed, day))
    requests = plan.filter(F.col("municipio").isNotNull())
    pending_requests = requests.filter(~F.col("done")).select("provincia", "municipio")
    empty_provinces = plan.filter(F.col("municipio").isNull()).select("provincia")
    run_concurrently(
        spark,
        lambda: export_csv(pending_requests, workspace.path("forecast_requests")),
        lambda: export_csv(
            empty_provinces, workspace.path("provinces_without_municipalities")
        ),
    )
    return requests
