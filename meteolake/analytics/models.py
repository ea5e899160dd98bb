"""Learned models: station forecasts from province forecasts, and climate types.

The forecast models are fitted on medians per station, which has a row per day at most, or on sums
per probability band. Neither grows a task with the number of stations.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.analytics.forecasts import with_lead_days
from meteolake.functions.weather import WET_DAY_MM, extract_province_code
from meteolake.operators.rollups import attach_province
from meteolake.runtime import checkpoint

NUM_CLIMATE_CLUSTERS = 5
CLIMATE_FEATURES = ("mean_temp", "temp_range", "annual_rain")

# How many days of evidence the prior of a probability band is worth.
_PRIOR_DAYS = 1.0
# The same for a station. Two days outvote a single faulty reading.
_STATION_PRIOR_DAYS = 2
_PROBABILITY_STEPS = 20
_STATIONS_PER_TASK = 100_000


def _join_day_ahead_forecast(
    daily: DataFrame,
    stations: DataFrame,
    forecasts: DataFrame,
    observed: str,
    forecast: str,
) -> DataFrame:
    """Station-days that have `observed`, with the province's mean `forecast` of the day before."""
    by_province = (
        with_lead_days(forecasts)
        .filter((F.col("lead_days") == 1) & F.col(forecast).isNotNull())
        .groupBy(extract_province_code(F.col("municipio")).alias("provincia"), "fecha")
        .agg(F.avg(forecast).alias(forecast))
    )
    days = attach_province(daily.filter(F.col(observed).isNotNull()), stations)
    return days.join(by_province, ["provincia", "fecha"])


def build_temperature_examples(
    daily: DataFrame, stations: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Each station-day's `observed` maximum, with its province's day-ahead `raw_forecast`."""
    examples = _join_day_ahead_forecast(
        daily, stations, forecasts, "tmax", "temperatura_maxima"
    )
    return examples.select("base", "fecha", "temperatura_maxima", "tmax").toDF(
        "base", "fecha", "raw_forecast", "observed"
    )


def _approx_median(value: Column) -> Column:
    """A median in bounded memory, exact for up to some thousands of rows."""
    return (F.percentile_approx(value, 0.5) - F.percentile_approx(-value, 0.5)) / 2


def _expected_bias(biases: DataFrame) -> Column:
    """A line through the median `bias` of the lower and of the higher half of the stations."""
    altitude, bias = F.col("altitud"), F.col("bias")
    halfway, typical = biases.agg(
        _approx_median(altitude), _approx_median(bias)
    ).first()
    halves = altitude <= F.lit(halfway), altitude > F.lit(halfway)
    centres = (
        _approx_median(F.when(half, value))
        for half in halves
        for value in (altitude, bias)
    )
    low, low_bias, high, high_bias = map(F.lit, biases.agg(*centres).first())
    on_line = low_bias + (altitude - low) * (high_bias - low_bias) / (high - low)
    return F.coalesce(on_line, F.lit(typical or 0.0))


def fit_temperature_offsets(examples: DataFrame, stations: DataFrame) -> DataFrame:
    """The `offset` of every station's maximum from its province's forecast.

    It is the median of the station's errors and of two days of what is expected at its altitude.
    Medians shrug off faulty readings of any size. A station without examples gets the expectation.
    """
    errors = examples.select(
        "base", (F.col("observed") - F.col("raw_forecast")).alias("error")
    )
    heights = stations.select(F.col("id").alias("base"), "altitud")
    biases = errors.groupBy("base").agg(F.median("error").alias("bias"))
    known = checkpoint(heights.join(biases, "base", "left"))
    expected = _expected_bias(known.filter(F.col("bias").isNotNull()))
    priors = known.select(
        "base", F.explode(F.array_repeat(expected, _STATION_PRIOR_DAYS))
    )
    # Rounding removes the last bits, which depend on the order in which forecasts were summed.
    return (
        errors.union(priors)
        .groupBy("base")
        .agg(F.round(F.median("error"), 6).alias("offset"))
    )


def correct_temperatures(examples: DataFrame, offsets: DataFrame) -> DataFrame:
    predicted = F.col("raw_forecast") + F.col("offset")
    return examples.join(offsets, "base").select(
        *examples.columns, predicted.alias("predicted")
    )


def temperature_errors(scored: DataFrame) -> dict[str, float | None]:
    """The mean absolute errors of the raw forecast and of the model."""
    errors = (
        F.avg(F.abs(F.col(name) - F.col("observed"))).alias(name)
        for name in ("raw_forecast", "predicted")
    )
    return scored.agg(*errors).first().asDict()


def build_rain_examples(
    daily: DataFrame, stations: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Whether each station-day was `wet`, with its province's day-ahead `raw_probability`."""
    return _join_day_ahead_forecast(
        daily, stations, forecasts, "prec", "prob_precipitacion"
    ).select(
        "base",
        "fecha",
        (F.col("prob_precipitacion") / 100).alias("raw_probability"),
        (F.col("prec") >= WET_DAY_MM).cast("int").alias("wet"),
    )


def fit_rain_calibration(examples: DataFrame) -> IsotonicRegressionModel:
    """A rising curve from `raw_probability` to the `predicted` chance of rain at one station.

    Every band starts from the belief that the forecast is right, so bands without examples keep
    their forecast probability.
    """
    prior = examples.sparkSession.range(_PROBABILITY_STEPS + 1, numPartitions=1).select(
        F.col("id").alias("step"),
        (_PRIOR_DAYS * F.col("id") / _PROBABILITY_STEPS).alias("wet"),
        F.lit(_PRIOR_DAYS).alias("days"),
    )
    step = F.rint(F.col("raw_probability") * _PROBABILITY_STEPS).cast("bigint")
    seen = examples.filter(F.col("raw_probability").between(0, 1)).select(
        step, "wet", F.lit(1.0)
    )
    bands = (
        prior.union(seen)
        .groupBy((F.col("step") / _PROBABILITY_STEPS).alias("raw_probability"))
        .agg(
            (F.sum("wet") / F.sum("days")).alias("wet_share"),
            F.sum("days").alias("days"),
        )
    )
    return IsotonicRegression(
        featuresCol="raw_probability",
        labelCol="wet_share",
        weightCol="days",
        predictionCol="predicted",
    ).fit(bands)


def rain_errors(scored: DataFrame, training: DataFrame) -> dict[str, float | None]:
    """The Brier scores of the raw forecast, the model and the training days' share of rain."""
    chances = {
        "raw_probability": F.col("raw_probability"),
        "predicted": F.col("predicted"),
        "constant": F.lit(training.agg(F.avg("wet")).first()[0]),
    }
    errors = (
        F.avg(F.pow(chance - F.col("wet"), 2)).alias(n) for n, chance in chances.items()
    )
    return scored.agg(*errors).first().asDict()


def station_climates(normals: DataFrame) -> DataFrame:
    """Warmth, seasonal swing and yearly rain of the stations with normals for all twelve months."""
    return (
        normals.filter(F.col("tm_mes").isNotNull() & F.col("p_mes").isNotNull())
        .groupBy("base")
        .agg(
            F.count("*").alias("n_months"),
            F.avg("tm_mes").alias("mean_temp"),
            (F.max("tm_mes") - F.min("tm_mes")).alias("temp_range"),
            F.sum("p_mes").alias("annual_rain"),
        )
        .filter(F.col("n_months") == 12)
        .drop("n_months")
    )


def cluster_station_climates(
    climates: DataFrame, k: int = NUM_CLIMATE_CLUSTERS
) -> DataFrame:
    """Add a `cluster_id` from k-means over the standardized features.

    K-means draws its seeds per partition, so stations are laid out by their number and ids alone.
    The same input then gives the same groups on any cluster.
    """
    climates = checkpoint(climates)
    moments = (F.struct(F.avg(name), F.stddev_pop(name)) for name in CLIMATE_FEATURES)
    n_stations, *scales = climates.agg(F.count("*"), *moments).first()
    if not n_stations:
        return climates.withColumn("cluster_id", F.lit(0))

    def standardized(name: str, mean: float, deviation: float) -> Column:
        return (
            F.round((F.col(name) - mean) / deviation, 9)
            if deviation > 1e-9
            else F.lit(0.0)
        )

    features = (
        standardized(name, *scale) for name, scale in zip(CLIMATE_FEATURES, scales)
    )
    points = checkpoint(
        climates.withColumn("features", array_to_vector(F.array(*features)))
        .repartition(math.ceil(n_stations / _STATIONS_PER_TASK) + 1, "base")
        .sortWithinPartitions("base")
    )
    kmeans = KMeans(k=k, seed=0, maxIter=100, tol=1e-3, predictionCol="cluster_id")
    return kmeans.fit(points).transform(points).drop("features")
