"""Station network queries: locations, reporting coverage and observation revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake.analytics import neighbours, network
from meteolake.operators import curate
from meteolake.queries.workspace import Workspace
from meteolake.schemas import DAILY, FORECASTS, STATIONS
from meteolake.sources.captures import Captures


def label_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the covered provinces with their names and station and municipality counts."""
    captures = Captures(spark, data_dir)
    forecasts_df = curate.filter_valid_forecasts(captures.lines(FORECASTS))
    return network.province_directory(
        captures.stations(), forecasts_df, captures.lookups.names()
    )


def station_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each station's name, province and location."""
    return network.station_versions(Captures(spark, data_dir).lines(STATIONS))


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a station reported no data."""
    return network.station_outages(Captures(spark, data_dir).daily())


def observation_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the station-days whose values changed between ingestions."""
    captures = Captures(spark, data_dir)
    return network.observation_revisions(captures.lines(DAILY), captures.stations())


def reconcile_monthly_with_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published monthly values with aggregates of the daily history."""
    captures = Captures(spark, data_dir)
    return network.reconcile_monthly_with_daily(captures.monthly(), captures.daily())


def approx_reporting_stations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert a cardinality sketch per province and month, then estimate distinct station counts."""
    captures = Captures(spark, data_dir)
    table = Workspace(spark, work_dir).warehouse.table(network.STATION_SKETCHES)
    daily_df = curate.filter_valid_history(captures.lines(DAILY), DAILY)
    table.upsert(
        network.station_sketches(daily_df, captures.stations()), known_unique=True
    )
    return network.reporting_stations(table.read())


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's five nearest neighbours."""
    return neighbours.nearest_stations(Captures(spark, data_dir).stations())


def station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations that were relocated a short distance into sites."""
    return neighbours.station_sites(Captures(spark, data_dir).stations())


def fill_missing_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each station's missing daily mean temperatures from its neighbours."""
    captures = Captures(spark, data_dir)
    return neighbours.fill_missing_temperatures(captures.daily(), captures.stations())
