"""Run each cleaning step in isolation to inspect its effect on raw records before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.dates import issue_date
from meteolake.functions.weather import NO_DATA_TOKEN
from meteolake.operators import cleaning, provinces
from meteolake.schemas import (
    ARRIVAL,
    CLOCK_COLUMNS,
    DAILY,
    MESES,
    PREDICCION,
    WIND_COLUMNS,
)
from meteolake.sources import bulletins, payloads
from meteolake.sources.captures import (
    API_RESPONSES,
    DAILY_RECORDS,
    FORECAST_DOCS,
    FORECAST_RECORDS,
    MONTHLY_RECORDS,
    STATION_INVENTORY,
    Capture,
    Captures,
)


def _read_distinct_lines(
    spark: SparkSession, data_dir: str, capture: Capture, *columns: str
) -> DataFrame:
    """Read the ID and the given columns from a captured table, dropping duplicate rows."""
    return (
        Captures(spark, data_dir).read(capture).select(capture.id, *columns).distinct()
    )


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast monthly measures to numbers, converting blanks and sentinel tokens to null."""
    df = _read_distinct_lines(spark, data_dir, MONTHLY_RECORDS, *MESES.measures)
    return cleaning.coerce_numbers(df, MESES.measures, keep_tokens=False)


def convert_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert station inventory coordinates to decimal degrees."""
    df = _read_distinct_lines(
        spark, data_dir, STATION_INVENTORY, "indicativo", "latitud", "longitud"
    )
    return cleaning.convert_coordinates(df)


def decode_clock_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the five time-of-day columns of each daily record to HH.MM numbers."""
    return cleaning.decode_clock_times(
        _read_distinct_lines(spark, data_dir, DAILY_RECORDS, *CLOCK_COLUMNS)
    )


def decode_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode daily precipitation to millimetres, keeping the raw value."""
    df = _read_distinct_lines(spark, data_dir, DAILY_RECORDS, "prec")
    return cleaning.decode_precipitation(df.withColumn("raw_prec", F.col("prec")))


def null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the `nodato` sentinel with null in forecast measures."""
    df = _read_distinct_lines(spark, data_dir, FORECAST_RECORDS, *PREDICCION.measures)
    return cleaning.null_sentinels(df, PREDICCION.measures)


def convert_wind_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert forecast wind and gust speeds to metres per second."""
    return cleaning.convert_wind_speed(
        _read_distinct_lines(spark, data_dir, FORECAST_RECORDS, *WIND_COLUMNS)
    )


def parse_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each monthly record's period to the first day of the month, keeping the raw value."""
    df = _read_distinct_lines(spark, data_dir, MONTHLY_RECORDS, "fecha")
    return cleaning.parse_periods(
        df.withColumn("raw_fecha", F.col("fecha")), "fecha", "month"
    )


def localize_issue_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each forecast's issue time to a timestamp and add its local date."""
    df = cleaning.localize_issue_times(
        _read_distinct_lines(spark, data_dir, FORECAST_RECORDS, "elaborado")
    )
    return df.withColumn("issue_date", issue_date(F.col("elaborado")))


def drop_empty_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep forecast records that have all key fields and a measure other than `nodato`."""
    df = _read_distinct_lines(spark, data_dir, FORECAST_RECORDS, *PREDICCION.columns)
    return cleaning.drop_empty_records(
        df, PREDICCION.key, PREDICCION.measures, [NO_DATA_TOKEN]
    )


def reduce_period_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the four per-period measures in forecast documents to one value per day."""
    parsed = bulletins.parse_documents(Captures(spark, data_dir).read(FORECAST_DOCS))
    days = bulletins.day_periods(bulletins.usable_documents(parsed))
    periods = days.select("doc_id", "day_pos", *bulletins.PERIOD_MEASURES)
    return cleaning.reduce_period_values(periods, bulletins.PERIOD_MEASURES).distinct()


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily records that a collection would land, without writing them."""
    responses = Captures(spark, data_dir).read(API_RESPONSES)
    parsed = payloads.parse_responses(responses.filter(F.col("dataset") == DAILY.name))
    records = payloads.clean_observations(payloads.station_year_files(parsed), DAILY)
    return records.drop("extra", "url", ARRIVAL)


def resolve_province_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventory record's province name and its matching code, if any."""
    df = _read_distinct_lines(spark, data_dir, STATION_INVENTORY, "provincia")
    return provinces.resolve_province_codes(
        df, Captures(spark, data_dir).lookups.keys()
    )


def canonicalize_province_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize inventory province names and resolve their codes with and without aliases."""
    lookups = Captures(spark, data_dir).lookups
    df = _read_distinct_lines(spark, data_dir, STATION_INVENTORY, "provincia")
    canonical_df = provinces.canonicalize_province_names(df, lookups.aliases())
    direct_codes_df = provinces.resolve_province_codes(
        canonical_df, lookups.keys(), output="direct_codigo"
    )
    return provinces.resolve_province_codes(
        direct_codes_df, lookups.keys(), column="preferred"
    )


def curate_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the station load and return its rows without writing them."""
    return Captures(spark, data_dir).stations()


def curate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the daily load and return its rows without writing them."""
    return Captures(spark, data_dir).daily()


def curate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the monthly load and return its rows without writing them."""
    return Captures(spark, data_dir).monthly()


def curate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the forecast load and return its rows without writing them."""
    return Captures(spark, data_dir).forecasts().drop(ARRIVAL)
