"""Queries that replay captured tables through the streaming jobs, restarting between batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meteolake.plans.load import load_stations
from meteolake.queries.workspace import Workspace
from meteolake.schemas import (
    DAILY,
    DIAS,
    MONTHLY,
    MUN_PREDICCION,
    PREDICCION,
    PROV_SEMANAS,
    STATIONS,
)
from meteolake.sources.captures import (
    API_RESPONSES,
    DAILY_RECORDS,
    FORECAST_DOCS,
    FORECAST_RECORDS,
    MONTHLY_RECORDS,
    Captures,
)
from meteolake.streaming import forecasts, health, history
from meteolake.streaming.inbox import replay


def stream_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream daily records into `dias`, keeping the latest per key, and return the table."""
    captures = Captures(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    load_stations(workspace.warehouse, captures.lines(STATIONS))
    replay(
        captures,
        [DAILY_RECORDS],
        lambda df: history.stream_history(
            {DAILY: df}, workspace.warehouse, refresh_rollups=False
        ),
        workspace.path("stream"),
    )
    return workspace.warehouse.read(DIAS)


def stream_province_weekly(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream daily and monthly records, refreshing the rollups, and return the weekly rollup."""
    captures = Captures(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    load_stations(workspace.warehouse, captures.lines(STATIONS))
    replay(
        captures,
        [DAILY_RECORDS, MONTHLY_RECORDS],
        lambda daily_df, monthly_df: history.stream_history(
            {DAILY: daily_df, MONTHLY: monthly_df}, workspace.warehouse
        ),
        workspace.path("stream"),
    )
    return workspace.warehouse.read(PROV_SEMANAS)


def stream_forecasts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream forecasts within the lookback window into `prediccion` and return the table."""
    workspace = Workspace(spark, work_dir)
    job = partial(forecasts.stream_forecasts, warehouse=workspace.warehouse)
    captures = Captures(spark, data_dir)
    replay(
        captures, [FORECAST_RECORDS], job, workspace.path("stream"), batch_bytes=None
    )
    return workspace.warehouse.read(PREDICCION)


def stream_municipality_forecast(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream forecast records, refreshing `mun_prediccion`, and return that rollup."""
    workspace = Workspace(spark, work_dir)
    job = partial(forecasts.stream_municipality_forecast, warehouse=workspace.warehouse)
    replay(Captures(spark, data_dir), [FORECAST_RECORDS], job, workspace.path("stream"))
    return workspace.warehouse.read(MUN_PREDICCION)


def stream_forecast_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream XML documents into the warehouse and return the resulting province forecast."""
    workspace = Workspace(spark, work_dir)
    job = partial(forecasts.stream_forecast_documents, warehouse=workspace.warehouse)
    replay(Captures(spark, data_dir), [FORECAST_DOCS], job, workspace.path("stream"))
    return spark.table("prov_prediccion")


def stream_collection_health(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the history API responses and return their outcomes by dataset and hour."""
    workspace = Workspace(spark, work_dir)
    job = partial(health.stream_collection_health, warehouse=workspace.warehouse)
    replay(Captures(spark, data_dir), [API_RESPONSES], job, workspace.path("stream"))
    return workspace.warehouse.read(health.COLLECTION_HEALTH)
