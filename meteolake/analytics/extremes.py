"""Extreme weather: heat waves, dry spells, record-breaking days and published monthly extremes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.numbers import NUMBER_PATTERN
from meteolake.functions.text import first_group, matches, trimmed
from meteolake.operators.cleaning import parse_periods
from meteolake.operators.curate import filter_known_stations
from meteolake.operators.merge import newest
from meteolake.operators.rollups import attach_province
from meteolake.operators.sequences import group_consecutive_days
from meteolake.schemas import MESES, MONTHLY_EXTREMES

SUMMER_MONTHS = (6, 7, 8)
MIN_SUMMER_DAYS = 60
HEAT_PERCENTILE = 90
MIN_HEAT_WAVE_DAYS = 3
RAINY_STATION_MM = 1
DRY_DAY_RAINY_PERCENT = 10
RECORD_MEASURES = ("tmax", "tmin", "prec", "racha")


def heat_waves(daily: DataFrame) -> DataFrame:
    """Find runs of 3+ consecutive days at or above a station's 90th percentile of summer `tmax`."""
    station_window = Window.partitionBy("base")
    summer_tmax = F.col("summer_tmax")
    n_summer_days = F.col("n_summer")
    is_percentile_rank = F.col("place") == F.ceil(n_summer_days * HEAT_PERCENTILE / 100)
    hot_days = (
        daily.filter(F.col("tmax").isNotNull())
        .withColumn(
            "summer_tmax", F.when(F.month("fecha").isin(*SUMMER_MONTHS), F.col("tmax"))
        )
        .withColumn("n_summer", F.count(summer_tmax).over(station_window))
        .filter(n_summer_days >= MIN_SUMMER_DAYS)
        .withColumn(
            "place",
            F.row_number().over(station_window.orderBy(summer_tmax.asc_nulls_last())),
        )
        .withColumn(
            "threshold",
            F.max(F.when(is_percentile_rank, summer_tmax)).over(station_window),
        )
        .filter(F.col("tmax") >= F.col("threshold"))
    )
    hot_spells = group_consecutive_days(
        hot_days,
        ["base"],
        F.max("threshold").alias("threshold"),
        F.max("tmax").alias("peak_tmax"),
        F.min_by("fecha", F.struct(-F.col("tmax"), "fecha")).alias("peak_day"),
    )
    return hot_spells.filter(F.col("n_days") >= MIN_HEAT_WAVE_DAYS)


def dry_spells(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Find the longest run of days with rain at under 10% of stations, per province and year."""
    is_dry = 100 * F.count_if(F.col("prec") >= RAINY_STATION_MM) < (
        DRY_DAY_RAINY_PERCENT * F.count("prec")
    )
    dry_days = (
        attach_province(daily, stations)
        .groupBy("provincia", "fecha")
        .agg(is_dry.alias("is_dry"))
        .filter("is_dry")
        .withColumn("anio", F.year("fecha"))
    )
    spell = F.struct("first_day", "last_day", "n_days")
    return (
        group_consecutive_days(dry_days, ["provincia", "anio"])
        .groupBy("provincia", "anio")
        .agg(
            F.min_by(spell, F.struct(-F.col("n_days"), "first_day")).alias("longest"),
            F.sum("n_days").alias("n_dry_days"),
        )
        .select("provincia", "anio", "longest.*", "n_dry_days")
    )


def record_breaking_days(daily: DataFrame) -> DataFrame:
    """Find days that break a station's record for the calendar month, excluding its first year."""
    history_window = (
        Window.partitionBy("base", "measure", F.month("fecha"))
        .orderBy("fecha")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Negate all measures except tmin so every record is a minimum. Ties go to the earliest day.
    sort_key = F.when(F.col("measure") == "tmin", F.col("observed")).otherwise(
        -F.col("observed")
    )
    previous_record = F.min(
        F.struct(sort_key.alias("mildness"), "fecha", "observed")
    ).over(history_window)
    return (
        daily.unpivot(["base", "fecha"], list(RECORD_MEASURES), "measure", "observed")
        .filter(F.col("observed").isNotNull())
        .withColumns(
            {"record": previous_record, "since": F.min("fecha").over(history_window)}
        )
        .filter(
            (F.year("since") < F.year("fecha")) & (sort_key < F.col("record.mildness"))
        )
        .select(
            "base",
            "fecha",
            "measure",
            "observed",
            F.col("record.observed").alias("previous_record"),
            F.col("record.fecha").alias("previous_day"),
        )
    )


def monthly_extremes(raw_monthly: DataFrame, stations: DataFrame) -> DataFrame:
    """Parse raw monthly extremes, such as `19.7(09)`, into a value and the date it occurred.

    The peak gust is prefixed with its direction: `02/17.5(14)`.
    """
    dated_rows = parse_periods(raw_monthly, "fecha", "month").filter(
        F.col("fecha").isNotNull()
    )
    latest_rows = filter_known_stations(newest(dated_rows, MESES.key), stations)
    text = trimmed(F.col("text"))
    is_gust = F.col("measure") == "w_racha"
    reading_pattern = rf"{NUMBER_PATTERN}\([^()]*\)"
    is_parseable = F.when(
        is_gust, matches(text, "[0-9]{2}/" + reading_pattern)
    ).otherwise(matches(text, reading_pattern))
    day = first_group(text, r"\(([0-9]{1,2})\)").try_cast("int")
    is_valid_day = day.between(1, F.dayofmonth(F.last_day("fecha")))
    return (
        latest_rows.unpivot(list(MESES.key), list(MONTHLY_EXTREMES), "measure", "text")
        .filter(is_parseable)
        .select(
            *MESES.key,
            "measure",
            first_group(text, rf"({NUMBER_PATTERN})\(")
            .try_cast("double")
            .alias("amount"),
            F.when(is_gust, text.substr(1, 2).try_cast("int")).alias("dir"),
            F.when(is_valid_day, F.date_add("fecha", day - 1)).alias("happened_on"),
        )
    )
