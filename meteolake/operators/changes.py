"""Detect changes between table snapshots and incrementally recompute the affected rollups."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.dates import week_start
from meteolake.functions.rows import row_hash
from meteolake.operators.joins import broadcast_if_small
from meteolake.operators.rollups import attach_province, province_daily, province_weekly
from meteolake.schemas import DIAS, MESES, PROV_SEMANAS, TableSpec

PROVINCE_WEEK_KEY = ["provincia", "lunes"]


class HistoryTables(NamedTuple):
    daily: DataFrame
    monthly: DataFrame
    stations: DataFrame


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the symmetric difference between two snapshots of a table with unique keys."""
    row_counts = before.unionByName(after).groupBy(*before.columns).count()
    return row_counts.filter(F.col("count") == 1).drop("count")


def find_reassigned_stations(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the stations whose province changed. The change applies to their entire history."""
    previous_provinces = before.select("id", F.col("provincia").alias("was_in"))
    return after.join(previous_provinces, "id").filter(
        F.col("provincia") != F.col("was_in")
    )


def _find_affected_dates(
    before: DataFrame, after: DataFrame, table: TableSpec
) -> DataFrame:
    """Return the old and new (province, date) pairs of all inserted, updated or reassigned rows.

    Old row hashes are subtracted from new ones per province and date, so unchanged rows cancel out.
    Only these sums are shuffled, with each hash split into 32-bit halves to avoid overflow.
    """
    fingerprint, sign = F.col("mark"), F.col("sign")
    signed = before.withColumn("sign", F.lit(-1)).unionByName(
        after.withColumn("sign", F.lit(1))
    )
    hashed = signed.withColumn("mark", row_hash(table.columns))
    hash_deltas = hashed.groupBy("provincia", "fecha").agg(
        F.sum(sign * F.shiftright(fingerprint, 32)).alias("high"),
        F.sum(sign * fingerprint.bitwiseAND(2**32 - 1)).alias("low"),
    )
    return hash_deltas.filter((F.col("high") != 0) | (F.col("low") != 0)).select(
        "provincia", "fecha"
    )


def find_affected_weeks(old: HistoryTables, new: HistoryTables) -> DataFrame:
    """Return the `provincia` and `lunes` of each week affected by a changed daily or monthly row."""
    days = _find_affected_dates(
        *(attach_province(s.daily, s.stations) for s in (old, new)), DIAS
    )
    months = _find_affected_dates(
        *(attach_province(s.monthly, s.stations) for s in (old, new)), MESES
    )
    first_monday = week_start(F.col("fecha"))
    last_monday = week_start(F.last_day("fecha"))
    offsets = F.sequence(F.lit(0), F.datediff(last_monday, first_monday), F.lit(7))
    mondays = F.transform(offsets, lambda offset: F.date_add(first_monday, offset))
    return (
        days.select("provincia", first_monday.alias("lunes"))
        .unionByName(months.select("provincia", F.explode(mondays).alias("lunes")))
        .distinct()
    )


def _join_on_week(days: DataFrame, affected_weeks: DataFrame, how: str) -> DataFrame:
    return (
        days.withColumn("lunes", week_start(F.col("fecha")))
        .join(affected_weeks, PROVINCE_WEEK_KEY, how)
        .drop("lunes")
    )


def recompute_affected_days(
    existing: DataFrame, history: HistoryTables, affected_weeks: DataFrame
) -> DataFrame:
    """Return the existing daily province rollup with affected weeks recomputed from `history`."""
    affected_weeks = broadcast_if_small(affected_weeks)
    stations = broadcast_if_small(
        history.stations.join(affected_weeks, "provincia", "left_semi")
    )
    daily = _join_on_week(
        attach_province(history.daily, stations), affected_weeks, "left_semi"
    )
    recomputed = province_daily(daily, history.monthly, stations)
    return _join_on_week(existing, affected_weeks, "left_anti").unionByName(recomputed)


def recompute_affected_weeks(
    existing: DataFrame, province_days: DataFrame, affected_weeks: DataFrame
) -> DataFrame:
    """Recompute the affected weeks. Existing weeks with no days left become `removed` tombstones."""
    recomputed = province_weekly(
        _join_on_week(province_days, affected_weeks, "left_semi")
    )
    join_keys = [*PROV_SEMANAS.key, "lunes"]
    return (
        recomputed.withColumn("removed", F.lit(False))
        .join(
            existing.join(affected_weeks, PROVINCE_WEEK_KEY, "left_semi").select(
                *join_keys
            ),
            join_keys,
            "full",
        )
        .fillna({"removed": True})
    )
