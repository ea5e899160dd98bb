"""Nonparametric standardized precipitation index (SPI; Farahmand and AghaKouchak, 2015)."""

from __future__ import annotations

from statistics import NormalDist

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.rows import first_matching_condition

SPI_WINDOW_MONTHS = (3, 6, 12)
MIN_YEARS = 10
SEVERITY_THRESHOLDS = {"extreme": -2, "severe": -1.5, "moderate": -1}


def _normal_quantile(probability: Column) -> Column:
    @F.arrow_udf("double")
    def inverse_cdf_udf(probabilities: pa.Array) -> pa.Array:
        encoded = probabilities.dictionary_encode()
        quantiles = map(NormalDist().inv_cdf, encoded.dictionary.to_pylist())
        return pa.array(quantiles, pa.float64()).take(encoded.indices)

    return inverse_cdf_udf(probability)


def _rolling_rain_total(span: int) -> Column:
    """Sum rainfall over the trailing `span` months as exact decimals (null if any is missing)."""
    month_index = F.year("fecha") * 12 + F.month("fecha")
    rolling_window = (
        Window.partitionBy("base").orderBy(month_index).rangeBetween(1 - span, 0)
    )
    rain = F.col("p_mes").try_cast("decimal(36,18)")
    total = F.when(
        F.count(rain).over(rolling_window) == span, F.sum(rain).over(rolling_window)
    )
    return F.struct(F.lit(span).alias("span_months"), total.alias("total_mm"))


def drought_index(monthly: DataFrame) -> DataFrame:
    """Compute `spi` by ranking each station's rainfall totals for the same months across years.

    Ties get their average rank, and ranks are converted to probabilities with the Gringorten
    plotting position. Totals with fewer than ten years of comparable data are excluded.
    """
    totals = (
        monthly.filter(F.col("p_mes") >= 0)
        .withColumn("totals", F.array(*map(_rolling_rain_total, SPI_WINDOW_MONTHS)))
        .select("base", "fecha", F.inline("totals"))
        .filter(F.col("total_mm").isNotNull())
    )
    period_window = Window.partitionBy("base", "span_months", F.month("fecha"))
    rank_window = period_window.orderBy("total_mm")
    average_rank = (F.rank().over(rank_window) + F.count("*").over(rank_window)) / 2
    severity = first_matching_condition(
        {
            name: F.col("spi") <= threshold
            for name, threshold in SEVERITY_THRESHOLDS.items()
        }
    )
    return (
        totals.withColumns(
            {"rank": average_rank, "n_years": F.count("*").over(period_window)}
        )
        .filter(F.col("n_years") >= MIN_YEARS)
        .withColumn(
            "spi", _normal_quantile((F.col("rank") - 0.44) / (F.col("n_years") + 0.12))
        )
        .withColumn("severity", F.coalesce(severity, F.lit("none")))
        .withColumn("total_mm", F.col("total_mm").cast("double"))
        .drop("rank")
    )
