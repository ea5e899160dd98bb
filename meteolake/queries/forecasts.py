"""Forecast quality queries: replays, revisions, verification and model-based corrections."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.analytics import forecasts, models
from meteolake.operators.sequences import has_hot_key
from meteolake.queries.rollups import province_daily_stats, province_forecast
from meteolake.queries.workspace import AS_OF, FIRST_SCORED_DAY, Workspace
from meteolake.runtime import checkpoint
from meteolake.schemas import FORECASTS
from meteolake.sources.captures import FORECAST_RECORDS, Captures


def outlook_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the seven-day outlook as of each ingestion date."""
    captures = Captures(spark, data_dir)
    return forecasts.outlook_replay(
        captures.forecasts(), captures.days(FORECAST_RECORDS)
    )


def province_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine observations and forecasts into one time series per province."""
    observed_df = province_daily_stats(spark, data_dir)
    return forecasts.province_timeline(observed_df, province_forecast(spark, data_dir))


def forecast_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute province-level temperature and wind forecast errors by lead time."""
    observed_df = province_daily_stats(spark, data_dir)
    return forecasts.forecast_verification(
        Captures(spark, data_dir).forecasts(), observed_df
    )


def rain_probability_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed rain frequency with the forecast, by lead time and probability bin."""
    captures = Captures(spark, data_dir)
    return forecasts.rain_probability_reliability(
        captures.forecasts(), captures.daily(), captures.stations()
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track revisions to the forecast maximum temperature for each municipality and date."""
    captures = Captures(spark, data_dir)
    is_skewed = has_hot_key(captures.lines(FORECASTS), ["municipio", "fecha"])
    return forecasts.forecast_revisions(captures.forecasts(), is_skewed)


def forecast_freshness(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the age and week-ahead coverage of each municipality's latest forecast."""
    return forecasts.forecast_freshness(Captures(spark, data_dir).forecasts(), as_of)


def _split(
    examples_df: DataFrame, first_scored_day: date
) -> tuple[DataFrame, DataFrame]:
    examples_df = checkpoint(examples_df)
    is_train = F.col("fecha") < first_scored_day
    return examples_df.filter(is_train), examples_df.filter(~is_train)


def learn_temperature_correction(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first_scored_day: date = FIRST_SCORED_DAY,
) -> DataFrame:
    """Fit per-station offsets to the province's forecast maximum and score the test period."""
    captures = Captures(spark, data_dir)
    stations_df = captures.stations()
    examples_df = models.build_temperature_examples(
        captures.daily(), stations_df, captures.forecasts()
    )
    train_df, test_df = _split(examples_df, first_scored_day)
    offsets = models.fit_temperature_offsets(train_df, stations_df)
    scored_df = checkpoint(models.correct_temperatures(test_df, offsets))
    Workspace(spark, work_dir).report(
        "temperature_errors", models.temperature_errors(scored_df)
    )
    return scored_df


def learn_rain_probability(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first_scored_day: date = FIRST_SCORED_DAY,
) -> DataFrame:
    """Calibrate station rain probabilities from province forecasts and score the test period."""
    captures = Captures(spark, data_dir)
    examples_df = models.build_rain_examples(
        captures.daily(), captures.stations(), captures.forecasts()
    )
    train_df, test_df = _split(examples_df, first_scored_day)
    scored_df = models.fit_rain_calibration(train_df).transform(test_df)
    Workspace(spark, work_dir).report(
        "rain_errors", models.rain_errors(scored_df, train_df)
    )
    return scored_df
