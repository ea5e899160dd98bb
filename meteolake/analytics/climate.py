"""Climate normals, anomalies and long-term trends by station and province.

Curated history has one row per station and day or month. Per-station windows and lists are
therefore bounded by the date range, regardless of how often the station's data was ingested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.operators.rollups import attach_province

TREND_MIN_MONTHS = 60
RAIN_WINDOW_DAYS = (7, 30, 365)
WATER_YEAR_FIRST_MONTH = 10
COMPASS_POINTS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# Limits the relative rank error of approximate percentiles to 0.1%.
_PERCENTILE_ACCURACY = 1000


def _year_range_columns() -> list[Column]:
    return [
        F.year(F.min("fecha")).alias("first_year"),
        F.year(F.max("fecha")).alias("last_year"),
    ]


def climate_normals(monthly: DataFrame) -> DataFrame:
    """Compute temperature and rainfall normals per station and calendar month (`mes`)."""
    return monthly.groupBy("base", F.month("fecha").alias("mes")).agg(
        F.count("*").alias("n_years"),
        *_year_range_columns(),
        *(F.avg(name).alias(name) for name in ("tm_mes", "tm_max", "tm_min", "p_mes")),
        F.stddev_pop("tm_mes").alias("tm_mes_desviacion"),
        F.median("p_mes").alias("p_mes_median"),
    )


def temperature_trends(
    monthly: DataFrame, min_months: int = TREND_MIN_MONTHS
) -> DataFrame:
    """Fit each station's linear trend in degrees/decade, with an intercept per calendar month."""
    month_window = Window.partitionBy("base", "mes")
    station_window = Window.partitionBy("base")
    x = F.col("x")
    y = F.col("y")
    slope = F.col("slope")
    year = F.year("fecha")
    temperature = F.col("tm_mes")
    return (
        monthly.filter(temperature.isNotNull())
        .withColumns(
            {"mes": F.month("fecha"), "n_months": F.count("*").over(station_window)}
        )
        .filter(F.col("n_months") >= min_months)
        .withColumn("x", year - F.avg(year).over(month_window))
        .withColumn("y", temperature - F.avg(temperature).over(month_window))
        .withColumn(
            "slope",
            F.try_divide(
                F.sum(x * y).over(station_window), F.sum(x * x).over(station_window)
            ),
        )
        .groupBy("base", "n_months")
        .agg(
            *_year_range_columns(),
            (10 * F.max(slope)).alias("trend_per_decade"),
            F.sqrt(F.avg(F.pow(y - slope * x, 2))).alias("rmse"),
        )
    )


def province_weekly_anomalies(weekly: DataFrame) -> DataFrame:
    """Compute province temperature and rainfall anomalies against the same week in other years."""
    week_window = Window.partitionBy("provincia", "semana")

    def compute_anomaly(name: str) -> Column:
        other_years_mean = F.try_divide(
            F.sum(name).over(week_window) - F.col(name),
            F.count(name).over(week_window) - 1,
        )
        return (F.col(name) - other_years_mean).alias(f"{name}_anomaly")

    return weekly.filter(F.col("tmed").isNotNull()).select(
        "provincia",
        "anio",
        "semana",
        (F.count("*").over(week_window) - 1).alias("n_years"),
        "tmed",
        compute_anomaly("tmed"),
        compute_anomaly("prec"),
    )


def rolling_rainfall(daily: DataFrame) -> DataFrame:
    """Compute rolling 7-, 30- and 365-day and water-year-to-date rainfall per station and day.

    Spark re-aggregates a sliding window frame for every row. Subtracting cumulative sums costs the
    same for any window size, and is exact in integer hundredths of a millimetre.
    """
    station_window = Window.partitionBy("base").orderBy("day")

    def compute_rolling_total(days: int, agg_expr: Column) -> Column:
        current_total, lagged_total = (
            agg_expr.over(
                station_window.rangeBetween(Window.unboundedPreceding, -lag_days)
            )
            for lag_days in (0, days)
        )
        return current_total - F.coalesce(lagged_total, F.lit(0))

    total = F.sum("hundredths")
    n_values = F.count("hundredths")
    rolling_totals = {
        f"prec_{days}d": F.when(
            compute_rolling_total(days, n_values) > 0,
            compute_rolling_total(days, total) / 100,
        )
        for days in RAIN_WINDOW_DAYS
    }
    water_year = F.year(F.add_months("fecha", 1 - WATER_YEAR_FIRST_MONTH))
    water_year_total = (
        total.over(Window.partitionBy("base", water_year).orderBy("day")) / 100
    )
    return (
        daily.withColumn("day", F.unix_date("fecha"))
        .withColumn("hundredths", F.rint(F.col("prec") * 100).cast("bigint"))
        .withColumns(
            {**rolling_totals, "n_values_365d": compute_rolling_total(365, n_values)}
        )
        .select(
            "base",
            "fecha",
            *rolling_totals,
            water_year_total.alias("prec_water_year"),
            "n_values_365d",
        )
    )


def wind_rose(daily: DataFrame) -> DataFrame:
    """Summarize the frequency and speed of daily peak gusts per station and compass sector."""
    sector_index = F.floor(F.col("dir") * 10 / 45 + 0.5).cast("int")
    sector = F.get(F.lit([*COMPASS_POINTS, "N"]), sector_index).alias("sector")
    share = F.col("n_days") / F.sum("n_days").over(Window.partitionBy("base"))
    return (
        daily.filter(F.col("racha").isNotNull() & F.col("dir").between(1, 36))
        .groupBy("base", sector)
        .agg(
            F.count("*").alias("n_days"),
            F.avg("racha").alias("mean_racha"),
            F.max("racha").alias("max_racha"),
        )
        .select(
            "base",
            "sector",
            "n_days",
            share.alias("day_share"),
            "mean_racha",
            "max_racha",
        )
    )


def weather_percentiles(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Estimate temperature, rainfall and gust percentiles by province and calendar month."""
    estimates = F.percentile_approx(
        "value", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    percentile_cols = (
        F.col("estimates")[index].alias(name) for index, name in enumerate(PERCENTILES)
    )
    return (
        attach_province(daily, stations)
        .withColumn("mes", F.month("fecha"))
        .unpivot(
            ["provincia", "mes"], ["tmax", "tmin", "prec", "racha"], "measure", "value"
        )
        .filter(F.col("value").isNotNull())
        .groupBy("provincia", "mes", "measure")
        .agg(F.count("*").alias("n_values"), estimates.alias("estimates"))
        .select("provincia", "mes", "measure", "n_values", *percentile_cols)
    )
