"""Climate queries: normals, trends, extremes and long-term time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake.analytics import (
    climate,
    drought,
    extremes,
    grid,
    homogeneity,
    levels,
    models,
)
from meteolake.operators import rollups
from meteolake.runtime import empty_dataframe
from meteolake.schemas import DAILY, MESES, MONTHLY, to_ddl
from meteolake.sources.captures import Captures


def climate_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature and rainfall normals per station and calendar month."""
    return climate.climate_normals(Captures(spark, data_dir).monthly())


def temperature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's seasonally adjusted temperature trend per decade."""
    return climate.temperature_trends(Captures(spark, data_dir).monthly())


def province_weekly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each province's weekly temperature and rainfall with the same week in other years."""
    captures = Captures(spark, data_dir)
    empty_monthly_df = empty_dataframe(spark, to_ddl(MESES.types))
    daily_df = rollups.province_daily(
        captures.history(DAILY), empty_monthly_df, captures.stations()
    )
    return climate.province_weekly_anomalies(rollups.province_weekly(daily_df))


def rolling_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum rainfall per station-day over the trailing week, month and year, and since October."""
    return climate.rolling_rainfall(Captures(spark, data_dir).daily())


def drought_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's 3-, 6- and 12-month drought index relative to its own history."""
    return drought.drought_index(Captures(spark, data_dir).monthly())


def grid_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily temperature and rainfall to a 0.25° grid from stations within 30 km."""
    captures = Captures(spark, data_dir)
    return grid.grid_daily_weather(captures.history(DAILY), captures.stations())


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each station's peak daily gusts by direction and speed."""
    return climate.wind_rose(Captures(spark, data_dir).daily())


def approx_weather_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles per province and calendar month as anomaly thresholds."""
    captures = Captures(spark, data_dir)
    return climate.weather_percentiles(captures.daily(), captures.stations())


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive days above each station's summer threshold."""
    return extremes.heat_waves(Captures(spark, data_dir).daily())


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest dry spell per province and year."""
    captures = Captures(spark, data_dir)
    return extremes.dry_spells(captures.daily(), captures.stations())


def record_breaking_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days when a station broke its heat, cold, rainfall or gust record for the month."""
    return extremes.record_breaking_days(Captures(spark, data_dir).daily())


def monthly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six published extremes per station-month and the days they occurred."""
    captures = Captures(spark, data_dir)
    return extremes.monthly_extremes(captures.lines(MONTHLY), captures.stations())


def adjusted_province_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly temperature per province, adjusted for station additions and removals."""
    captures = Captures(spark, data_dir)
    return levels.adjusted_province_series(captures.monthly(), captures.stations())


def homogenize_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and correct breakpoints from relocations or new instruments in long station series."""
    captures = Captures(spark, data_dir)
    return homogeneity.homogenize_station_series(
        captures.monthly(), captures.stations()
    )


def cluster_station_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into five climate types by temperature, seasonal range and rainfall."""
    features = models.station_climates(climate_normals(spark, data_dir))
    return models.cluster_station_climates(features)
