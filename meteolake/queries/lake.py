"""Queries that read and catalog a raw data lake reconstructed from its upload log."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meteolake.functions.dates import utc_midnight
from meteolake.plans import repair
from meteolake.queries.workspace import LAST_HISTORY_LOAD, Workspace
from meteolake.runtime import checkpoint
from meteolake.schemas import DAILY, FORECASTS, MONTHLY, RAW_DATASETS, STATIONS, Dataset
from meteolake.sources import catalog, uploads
from meteolake.sources.captures import LAKE_FILES, Captures
from meteolake.sources.csv import export_csv
from meteolake.sources.lake import Lake, select_declared_columns, unreadable_lines

log = logging.getLogger(__name__)

LAKE_HOLDINGS = r"""
WITH stations AS (
    SELECT string(indicativo) AS place, min(string(provincia)) AS provincia
    FROM raw_bases GROUP BY ALL
), lines AS (
    SELECT 'DIA' AS dataset, NULL AS folder, year AS period, base AS place,
        string(tmax) AS reading, typeof(tmax) AS kind
    FROM raw_dia
    UNION ALL
    SELECT 'MES', NULL, year, base, string(tm_max), typeof(tm_max) FROM raw_mes
    UNION ALL
    SELECT 'PREDICCION', provincia, left(elaborado, 10), string(municipio),
        string(temperatura_maxima), typeof(temperatura_maxima)
    FROM raw_prediccion
), places AS (
    SELECT dataset, folder, period, place, count(*) AS n_lines, max(try_cast(reading AS double))
        FILTER (WHERE kind <> 'string' OR reading RLIKE r'^[ \t\r\n]*[+-]?\d+(\.\d+)?[ \t\r\n]*\z')
        AS highest
    FROM lines GROUP BY ALL
)
SELECT dataset, coalesce(folder, provincia, 'unknown') AS provincia, period,
    sum(n_lines) AS n_lines, count(place) AS n_places, max(highest) AS highest
FROM places LEFT JOIN stations USING (place)
GROUP BY 1, 2, 3
"""


def _restore_lake(captures: Captures, workspace: Workspace, *datasets: Dataset) -> Lake:
    return uploads.restore_lake(
        captures.read(LAKE_FILES), workspace.path("lake"), datasets
    )


def _read_restored(
    spark: SparkSession, data_dir: str, work_dir: str | None, dataset: Dataset
) -> DataFrame:
    workspace = Workspace(spark, work_dir)
    raw_df = _restore_lake(Captures(spark, data_dir), workspace, dataset).scan(dataset)
    workspace.report(
        "unreadable_lines", {dataset.name: unreadable_lines(raw_df).count()}
    )
    return select_declared_columns(raw_df, dataset)


def read_raw_stations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read the station inventory from the lake's gzipped files."""
    return _read_restored(spark, data_dir, work_dir, STATIONS)


def read_raw_daily(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read the lake's gzipped daily history, with station and year partition columns."""
    return _read_restored(spark, data_dir, work_dir, DAILY)


def read_raw_monthly(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read the lake's gzipped monthly history, with station and year partition columns."""
    return _read_restored(spark, data_dir, work_dir, MONTHLY)


def read_raw_forecasts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read the lake's gzipped forecasts, with issue time and province partition columns."""
    return _read_restored(spark, data_dir, work_dir, FORECASTS)


def discover_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each dataset as a view, such as `raw_dia`, and return the inferred schemas."""
    lines_df = uploads.data_lines(Captures(spark, data_dir).read(LAKE_FILES))
    columns_df = checkpoint(catalog.discover_columns(lines_df))
    log.info("registered views: %s", catalog.register_datasets(lines_df, columns_df))
    return columns_df


def query_raw_lake(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    statement: str = LAKE_HOLDINGS,
) -> DataFrame:
    """Run SQL on the raw lake files. The default query summarizes them by province and period."""
    lake = _restore_lake(
        Captures(spark, data_dir), Workspace(spark, work_dir), *RAW_DATASETS
    )
    return catalog.query_lake(lake, statement)


def restore_forecasts_from_sources(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the lake's forecasts, restoring those overwritten by smaller uploads from XML."""
    workspace = Workspace(spark, work_dir)
    lake = _restore_lake(Captures(spark, data_dir), workspace, FORECASTS)
    restoration = repair.restore_from_sources(lake)
    export_csv(restoration.folders, workspace.path("restored_folders"))
    export_csv(restoration.useless, workspace.path("useless_sources"))
    return repair.read_with_restored(lake)


def file_manifest(
    spark: SparkSession, data_dir: str, prefix: str = "", suffix: str = ".gz"
) -> DataFrame:
    """List the current version of each matching file, with its dataset, station and year."""
    files_df = uploads.current_versions(Captures(spark, data_dir).read(LAKE_FILES))
    return uploads.file_manifest(files_df, prefix, suffix)


def changed_partitions(
    spark: SparkSession, data_dir: str, last_load: date = LAST_HISTORY_LOAD
) -> DataFrame:
    """Return partitions with uploads since the last load. If empty, the load can be skipped."""
    upload_log_df = Captures(spark, data_dir).read(LAKE_FILES)
    changed_df = uploads.changed_partitions(upload_log_df, utc_midnight(last_load))
    if uploads.can_skip_load(changed_df):
        log.warning(
            "no data has landed since %s, so the load can be skipped", last_load
        )
    return changed_df
