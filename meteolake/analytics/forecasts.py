"""Forecast revisions, freshness and verification against observations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions.dates import issue_date, lead_days, utc_day
from meteolake.functions.weather import WET_DAY_MM, extract_province_code
from meteolake.operators import rollups
from meteolake.operators.cleaning import drop_empty_records
from meteolake.operators.merge import top_n_per_key
from meteolake.operators.sequences import with_previous
from meteolake.runtime import checkpoint
from meteolake.schemas import ARRIVAL, OUTLOOK_DAYS, PREDICCION

# Maps each observed measure to its forecast column. Both use the same unit.
FORECAST_COLUMN_BY_MEASURE = {
    "tmax": "temperatura_maxima",
    "tmin": "temperatura_minima",
    "velmedia": "viento_velocidad",
    "racha": "racha_max",
}


def with_lead_days(forecasts: DataFrame) -> DataFrame:
    """Add `lead_days` (issue date to target date) and keep rows with a non-negative lead time."""
    forecasts_with_lead = forecasts.withColumn(
        "lead_days", lead_days(F.col("elaborado"), F.col("fecha"))
    )
    return forecasts_with_lead.filter(F.col("lead_days") >= 0)


def outlook_replay(forecasts: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Rebuild the point-in-time outlook for each of `as_of_dates` from the rows ingested by then.

    A row applies only to the seven as-of dates ending on its target date. Exploding it to those
    dates allows any number of them to be replayed in one pass.
    """
    as_of = F.col("as_of")
    available_forecasts = (
        forecasts.withColumn("ahead", F.explode(F.lit(list(range(OUTLOOK_DAYS)))))
        .withColumn("as_of", F.date_sub("fecha", F.col("ahead")))
        .filter(
            (as_of >= utc_day(F.col(f"{ARRIVAL}.landed_at")))
            & as_of.isin(list(as_of_dates))
        )
    )
    group_cols = ["as_of"]
    province_days = rollups.province_forecast(
        rollups.municipality_forecast(available_forecasts, group_cols), group_cols
    )
    return rollups.summarize_days(province_days, group_cols)


def province_timeline(observed: DataFrame, forecast: DataFrame) -> DataFrame:
    """Build a daily series per province, falling back to forecasts on days without observations."""
    key_cols = ["provincia", "fecha"]
    observed_rows = observed.select(
        *key_cols,
        F.lit("observed").alias("origin"),
        *FORECAST_COLUMN_BY_MEASURE,
        "prec",
    )
    forecast_rows = forecast.select(
        *key_cols,
        F.lit("forecast").alias("origin"),
        *(
            F.col(source).cast("double").alias(name)
            for name, source in FORECAST_COLUMN_BY_MEASURE.items()
        ),
        "prob_precipitacion",
    )
    combined_rows = observed_rows.unionByName(forecast_rows, allowMissingColumns=True)
    return top_n_per_key(combined_rows, key_cols, [F.col("origin") != "observed"])


def forecast_verification(forecasts: DataFrame, observed: DataFrame) -> DataFrame:
    """Compute forecast bias, MAE and RMSE by province, lead time and measure."""
    group_cols = ["lead_days"]
    predicted = rollups.province_forecast(
        rollups.municipality_forecast(with_lead_days(forecasts), group_cols), group_cols
    )
    error_cols = (
        (F.col(source) - F.col(name)).alias(name)
        for name, source in FORECAST_COLUMN_BY_MEASURE.items()
    )
    error = F.col("error")
    return (
        predicted.join(observed, ["provincia", "fecha"])
        .select("provincia", "lead_days", *error_cols)
        .unpivot(
            ["provincia", "lead_days"],
            list(FORECAST_COLUMN_BY_MEASURE),
            "measure",
            "error",
        )
        .filter(error.isNotNull())
        .groupBy("provincia", "lead_days", "measure")
        .agg(
            F.count("*").alias("n_days"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )


def rain_probability_reliability(
    forecasts: DataFrame, daily: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute observed rain frequency and Brier score by lead time and forecast probability bin.

    The metrics cover every forecast-station pair within a province. To avoid materializing the
    pairs, each side is pre-aggregated by province and day, and the sums are multiplied.
    """
    percent = F.col("prob_precipitacion")
    probability_bin = (
        F.least(F.floor(percent / 10) * 10, F.lit(90)).cast("int").alias("band")
    )
    forecast_totals = (
        with_lead_days(forecasts)
        .filter(percent.between(0, 100))
        .groupBy(
            extract_province_code(F.col("municipio")).alias("provincia"),
            "fecha",
            "lead_days",
            probability_bin,
        )
        .agg(
            F.count("*").alias("n_forecasts"),
            (F.sum(percent) / 100).alias("sum_p"),
            (F.sum(percent * percent) / 100**2).alias("sum_p_squared"),
        )
    )
    observed_totals = (
        rollups.attach_province(daily, stations)
        .groupBy("provincia", "fecha")
        .agg(
            F.count("prec").alias("n_stations"),
            F.count_if(F.col("prec") >= WET_DAY_MM).alias("n_wet"),
        )
        .filter(F.col("n_stations") > 0)
    )

    def sum_product(forecast_col: str, station_col: str) -> Column:
        return F.sum(F.col(forecast_col) * F.col(station_col))

    n_pairs = sum_product("n_forecasts", "n_stations")
    n_wet = sum_product("n_forecasts", "n_wet")
    squared_error = (
        sum_product("sum_p_squared", "n_stations")
        - 2 * sum_product("sum_p", "n_wet")
        + n_wet
    )
    return (
        forecast_totals.join(observed_totals, ["provincia", "fecha"])
        .groupBy("lead_days", "band")
        .agg(
            n_pairs.alias("n_pairs"),
            (sum_product("sum_p", "n_stations") / n_pairs).alias("mean_probability"),
            (n_wet / n_pairs).alias("wet_share"),
            (squared_error / n_pairs).alias("brier"),
        )
    )


def forecast_revisions(forecasts: DataFrame, split_keys: bool = True) -> DataFrame:
    """Summarize revisions to the maximum temperature forecast per municipality and target date.

    Disable `split_keys` only if each key has few enough forecasts to sort in a single task.
    """
    key_cols = ["municipio", "fecha"]
    tmax_col = "temperatura_maxima"
    tmax_forecasts = forecasts.filter(F.col(tmax_col).isNotNull()).select(
        *key_cols, "elaborado", tmax_col
    )
    delta = F.col(tmax_col).cast("bigint") - F.col("previous")[tmax_col]
    sortable_delta = F.when(
        delta.isNotNull(), F.struct(-F.abs(delta), "elaborado", delta.alias("step"))
    )
    return (
        with_previous(tmax_forecasts, key_cols, "elaborado", [tmax_col], split_keys)
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("n_issues"),
            F.min_by(tmax_col, "elaborado").alias("first_tmax"),
            F.max_by(tmax_col, "elaborado").alias("last_tmax"),
            F.count_if(delta != 0).alias("n_changes"),
            F.min(sortable_delta)["step"].try_cast("int").alias("largest_step"),
            F.min(sortable_delta)["elaborado"].alias("largest_step_at"),
        )
        .filter(F.col("n_issues") > 1)
    )


def forecast_freshness(forecasts: DataFrame, as_of: date) -> DataFrame:
    """Report each municipality's latest issue time, missed issue dates and week-ahead coverage."""
    target_date = F.col("fecha")
    covered_dates = F.collect_set(
        F.when(rollups.in_outlook(target_date, as_of), target_date)
    )
    summary = checkpoint(
        drop_empty_records(forecasts, (), PREDICCION.measures)
        .groupBy("municipio")
        .agg(
            F.max("elaborado").alias("last_elaborado"),
            F.collect_set(issue_date(F.col("elaborado"))).alias("issue_dates"),
            F.size(covered_dates).cast("bigint").alias("n_days_covered"),
        )
    )
    # The collected set is bounded by the date range, even across all municipalities.
    all_dates = summary.select(F.explode("issue_dates").alias("day")).agg(
        F.collect_set("day")
    )
    expected_dates = F.filter("all_dates", lambda day: day >= F.col("first_date"))
    return summary.withColumns(
        {"all_dates": all_dates.scalar(), "first_date": F.array_min("issue_dates")}
    ).select(
        "municipio",
        "last_elaborado",
        F.datediff(F.lit(as_of), issue_date(F.col("last_elaborado"))).alias("age_days"),
        (F.size(expected_dates) - F.size("issue_dates"))
        .cast("bigint")
        .alias("n_missed_dates"),
        "n_days_covered",
    )
