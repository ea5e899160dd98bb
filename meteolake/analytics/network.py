"""Station network analytics: version history, outages, revisions and station counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.weather import WET_DAY_MM, extract_province_code
from meteolake.operators import curate
from meteolake.operators.cleaning import drop_empty_records
from meteolake.operators.merge import newest
from meteolake.operators.provinces import label_provinces
from meteolake.operators.rollups import attach_province
from meteolake.operators.sequences import (
    has_hot_key,
    with_row_number_and_next,
    with_previous,
)
from meteolake.runtime import checkpoint
from meteolake.schemas import ARRIVAL, BASES, DAILY, DIAS, TableSpec, parse_ddl

STATION_SKETCHES = TableSpec(
    "station_sketches",
    key=("provincia", "month"),
    types=parse_ddl("provincia string, month date, sketch binary"),
)

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_PRECISION = 14


def province_directory(
    stations: DataFrame, forecasts: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Return each covered province with its name, station count and municipality count."""
    municipalities = forecasts.select("municipio").distinct()
    members = stations.select("provincia", "id").unionByName(
        municipalities.withColumn(
            "provincia", extract_province_code(F.col("municipio"))
        ),
        allowMissingColumns=True,
    )
    counts = members.groupBy("provincia").agg(
        F.count("id").alias("n_stations"),
        F.count("municipio").alias("n_municipalities"),
    )
    labelled = label_provinces(counts, provinces)
    return labelled.select("provincia", "nombre", "n_stations", "n_municipalities")


def station_versions(raw_stations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 station history, with each version valid from its first inventory.

    Records are deduplicated by station and inventory before each station's rows are sorted.
    Hot keys (stations in very many inventories) are sorted across multiple tasks.
    """
    split_keys = has_hot_key(raw_stations, ["indicativo"])
    valid_stations = curate.filter_valid_stations(raw_stations).withColumns(
        {
            "valid_from": F.col(f"{ARRIVAL}.landed_at"),
            "attributes": F.struct(*BASES.measures),
        }
    )
    snapshots = newest(valid_stations, ["id", "valid_from"]).select(
        "id", "valid_from", "attributes"
    )
    lagged = with_previous(snapshots, ["id"], "valid_from", ["attributes"], split_keys)
    changes = lagged.filter(
        ~F.col("attributes").eqNullSafe(F.col("previous.attributes"))
    )
    return with_row_number_and_next(
        changes.drop("previous"), ["id"], "valid_from", split_keys
    ).select(
        "id",
        F.col("place").cast("int").alias("version_no"),
        "valid_from",
        F.col("next").alias("valid_to"),
        "attributes.*",
    )


def station_outages(daily: DataFrame) -> DataFrame:
    """Return each station's date ranges without reports, up to the latest report of any station."""
    next_report = F.lead("fecha").over(Window.partitionBy("base").orderBy("fecha"))
    last_reports = checkpoint(
        drop_empty_records(daily, (), DIAS.measures)
        .select("base", "fecha", next_report.alias("next_report"))
        .filter(~F.datediff("next_report", "fecha").eqNullSafe(1))
    )
    (max_date,) = last_reports.agg(F.max("fecha")).first()
    last_day = F.coalesce(F.date_sub("next_report", 1), F.lit(max_date))
    return last_reports.filter(last_day > F.col("fecha")).select(
        "base",
        F.date_add("fecha", 1).alias("first_day"),
        last_day.alias("last_day"),
        F.datediff(last_day, "fecha").alias("n_days"),
        F.col("next_report").isNull().alias("ongoing"),
    )


def observation_revisions(raw_daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the station-days whose decoded values changed between consecutive ingested records.

    Most records repeat the previous version's raw text, so they are decoded only when it differs.
    """
    versions = curate.filter_valid_history(raw_daily, DAILY).select(
        *DIAS.key, ARRIVAL, F.struct(*DIAS.measures).alias("raw")
    )
    lagged = with_previous(
        versions, DIAS.key, ARRIVAL, ["raw"], has_hot_key(raw_daily, DIAS.key)
    )
    decoded_pair = F.transform(
        F.array("previous.raw", "raw"),
        lambda raw: F.struct(
            *(curate.decode(DIAS, name, raw[name]) for name in DIAS.measures)
        ),
    )
    is_change = F.when(
        F.col("previous.raw") != F.col("raw"),
        F.size(F.array_distinct(decoded_pair)) > 1,
    )
    landed_at = F.col(f"{ARRIVAL}.landed_at")
    revised = (
        lagged.withColumn("changed_at", F.when(is_change, landed_at))
        .groupBy(*DIAS.key)
        .agg(
            F.count("*").alias("n_lines"),
            F.count("changed_at").alias("n_changes"),
            F.min(landed_at).alias("first_landed_at"),
            F.max("changed_at").alias("last_change_at"),
            curate.decode(DIAS, "tmed", F.min_by("raw.tmed", ARRIVAL)).alias(
                "first_tmed"
            ),
            curate.decode(DIAS, "tmed", F.max_by("raw.tmed", ARRIVAL)).alias(
                "last_tmed"
            ),
        )
        .filter(F.col("n_changes") > 0)
    )
    return curate.filter_known_stations(revised, stations)


def reconcile_monthly_with_daily(monthly: DataFrame, daily: DataFrame) -> DataFrame:
    """Return published monthly metrics minus daily aggregates, or null for incomplete months."""
    metrics = {
        "p_mes": ("prec", F.sum("prec")),
        "np_001": ("prec", F.count_if(F.col("prec") >= WET_DAY_MM)),
        "tm_mes": ("tmed", F.avg("tmed")),
        "nt_30": ("tmax", F.count_if(F.col("tmax") >= 30)),
        "nt_00": ("tmin", F.count_if(F.col("tmin") <= 0)),
    }

    def aggregate_if_complete(measure: str, agg_expr: Column) -> Column:
        return F.when(F.count(measure) == F.dayofmonth(F.last_day("fecha")), agg_expr)

    daily_rollup = (
        daily.withColumn("fecha", F.trunc("fecha", "month"))
        .groupBy("base", "fecha")
        .agg(
            F.count("*").alias("n_days"),
            *(
                aggregate_if_complete(*metric).alias(f"daily_{name}")
                for name, metric in metrics.items()
            ),
        )
    )
    differences = (
        (F.col(name) - F.col(f"daily_{name}")).alias(f"{name}_diff") for name in metrics
    )
    return monthly.join(daily_rollup, ["base", "fecha"]).select(
        "base", "fecha", "n_days", *differences
    )


def station_sketches(station_days: DataFrame, stations: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of reporting stations per province and month.

    Duplicates do not affect a sketch, so `station_days` may be valid records before deduplication.
    """
    months = station_days.select(
        "base", F.trunc("fecha", "month").alias("month")
    ).distinct()
    sketch = F.hll_sketch_agg(F.xxhash64("base"), _SKETCH_PRECISION)
    by_month = attach_province(months, stations).groupBy("provincia", "month")
    return by_month.agg(sketch.alias("sketch"))


def reporting_stations(sketches: DataFrame) -> DataFrame:
    """Estimate distinct station counts by province or `all`, and by month, year or `all`."""
    month = F.col("month").cast("string")
    time_spans = F.array(month.substr(1, 7), month.substr(1, 4), F.lit("all"))
    return (
        sketches.withColumn("provincia", F.explode(F.array("provincia", F.lit("all"))))
        .withColumn("time_span", F.explode(time_spans))
        .groupBy("provincia", "time_span")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_stations"))
    )
