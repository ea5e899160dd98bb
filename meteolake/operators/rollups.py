"""Rollups of weather observations by province and forecasts by municipality.

Each level takes an unweighted average of the level below it: a day counts once in its week however
many stations reported, so higher levels cannot be computed directly from station rows. All
aggregates support map-side partial aggregation, so large provinces do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions.dates import iso_year, week_start
from meteolake.functions.weather import extract_province_code
from meteolake.operators.cleaning import drop_empty_records
from meteolake.schemas import (
    MUN_PREDICCION,
    OUTLOOK_DAYS,
    PREDICCION,
    PROV_DIAS,
    PROV_SEMANAS,
)

_DAILY_AGGREGATIONS = {
    "prec": F.avg,
    "presmax": F.max,
    "presmin": F.min,
    "racha": F.max,
    "sol": F.max,
    "tmax": F.max,
    "tmed": F.avg,
    "tmin": F.min,
    "velmedia": F.avg,
}
_MONTHLY_AGGREGATIONS = {"e": F.avg, "hr": F.avg, "q_mar": F.avg}
_WEEKLY_AGGREGATIONS = _DAILY_AGGREGATIONS | _MONTHLY_AGGREGATIONS | {"sol": F.avg}
_FORECAST_AGGREGATIONS = {
    "prob_precipitacion": F.avg,
    "viento_velocidad": F.avg,
    "temperatura_maxima": F.max,
    "temperatura_minima": F.min,
    "humedad_relativa_maxima": F.max,
    "humedad_relativa_minima": F.min,
    "sens_termica_maxima": F.max,
    "sens_termica_minima": F.min,
    "racha_max": F.max,
    "uv_max": F.max,
    "cota_nieve_prov": F.max,
}


def _build_aggregates(
    aggregations: Mapping[str, Callable[[str], Column]],
) -> list[Column]:
    return [aggregate(name).alias(name) for name, aggregate in aggregations.items()]


def attach_province(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Add `provincia` if it is missing by joining to stations, which drops unknown stations.

    The station table grows with the network, so Spark chooses the join strategy based on its size.
    """
    if "provincia" in facts.columns:
        return facts
    return facts.join(stations.select(F.col("id").alias("base"), "provincia"), "base")


def province_daily_stats(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute means and extremes across stations for each province and day."""
    by_day = attach_province(daily, stations).groupBy("provincia", "fecha")
    return by_day.agg(*_build_aggregates(_DAILY_AGGREGATIONS))


def province_monthly_stats(monthly: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute mean vapour pressure, humidity and sea-level pressure per province and month."""
    by_month = attach_province(monthly, stations).groupBy("provincia", "fecha")
    return by_month.agg(
        *_build_aggregates(_MONTHLY_AGGREGATIONS), F.count("*").alias("n_stations")
    )


def province_daily(
    daily: DataFrame, monthly: DataFrame, stations: DataFrame
) -> DataFrame:
    """Build the daily province rollup, repeating monthly-only measures on each day of the month."""
    daily_stats = province_daily_stats(daily, stations).withColumn(
        "month", F.trunc("fecha", "month")
    )
    monthly_stats = province_monthly_stats(monthly, stations).withColumnRenamed(
        "fecha", "month"
    )
    return daily_stats.join(monthly_stats, ["provincia", "month"], "left").select(
        *PROV_DIAS.columns
    )


def province_weekly(province_days: DataFrame) -> DataFrame:
    """Aggregate by province and ISO week, including partial weeks. Rain and sun are daily means."""
    stddev_columns = [
        F.stddev_pop(name).alias(f"{name}_desviacion")
        for name in ("tmed", "tmax", "tmin")
    ]
    return (
        province_days.groupBy("provincia", week_start(F.col("fecha")).alias("lunes"))
        .agg(*_build_aggregates(_WEEKLY_AGGREGATIONS), *stddev_columns)
        .withColumns(
            {"anio": iso_year(F.col("lunes")), "semana": F.weekofyear("lunes")}
        )
        .select(*PROV_SEMANAS.columns)
    )


def municipality_forecast(forecasts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest forecast values per municipality, day and any extra `by` columns.

    Each measure takes its latest non-null value, so a row may combine several forecast issues and
    a newer null never overwrites an older value.
    """
    latest_values = [
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col("elaborado"))).alias(name)
        for name in PREDICCION.measures
    ]
    return (
        drop_empty_records(forecasts, (), PREDICCION.measures)
        .groupBy(*by, "municipio", "fecha")
        .agg(*latest_values)
        .withColumn("provincia", extract_province_code(F.col("municipio")))
        .select(*by, *MUN_PREDICCION.columns)
    )


def province_forecast(
    municipality_days: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate forecasts by province and day, weighting all municipalities equally."""
    return municipality_days.groupBy(*by, "provincia", "fecha").agg(
        *_build_aggregates(_FORECAST_AGGREGATIONS)
    )


def summarize_days(province_days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate daily forecasts into one forecast per province, weighting all days equally."""
    return province_days.groupBy(*by, "provincia").agg(
        *_build_aggregates(_FORECAST_AGGREGATIONS),
        F.stddev_pop("temperatura_minima").alias("tmin_desviacion"),
    )


def in_outlook(day: Column, as_of: date) -> Column:
    """Check whether `day` falls in the seven-day window starting on `as_of`."""
    return day.between(as_of, as_of + timedelta(days=OUTLOOK_DAYS - 1))


def raw_day_in_outlook(text: Column, as_of: date) -> Column:
    """Check `in_outlook` on raw strings for filter pushdown. Valid dates sort lexicographically."""
    return text.between(str(as_of), str(as_of + timedelta(days=OUTLOOK_DAYS - 1)))


def province_outlook(province_days: DataFrame, as_of: date) -> DataFrame:
    """Summarize each province's forecast over the seven-day window starting on `as_of`."""
    return summarize_days(province_days.filter(in_outlook(F.col("fecha"), as_of)))
