"""Incrementally refresh the stored rollups from the curated tables and publish them as views.

Each rollup commit records the versions of its source tables. A refresh diffs those versions against
the current ones at file level and re-aggregates only the keys whose rows changed. It needs no state
from the load step, so it also catches up after an interrupted job.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.operators import changes, rollups
from meteolake.operators.changes import HistoryTables
from meteolake.operators.joins import broadcast_if_small
from meteolake.operators.merge import filter_new_rows
from meteolake.runtime import checkpoint
from meteolake.schemas import (
    BASES,
    DIAS,
    FEED_TIME_ZONE,
    MESES,
    MUN_PREDICCION,
    PREDICCION,
    PROV_DIAS,
    PROV_SEMANAS,
    TableSpec,
)
from meteolake.sources.table import Snapshot, Table
from meteolake.sources.warehouse import Warehouse

_SOURCE_VERSIONS_KEY = "built_from"
_HISTORY_TABLES = (DIAS, MESES, BASES)
# Session config key that stores the warehouse and outlook date of the published views.
_PUBLISHED_VIEWS_SETTING = "spark.meteolake.served"


@dataclass(frozen=True)
class _HistorySnapshots:
    """One snapshot of each table that the history rollups depend on."""

    warehouse: Warehouse
    snapshots: Mapping[TableSpec, Snapshot]

    @classmethod
    def current(cls, warehouse: Warehouse) -> _HistorySnapshots:
        return cls(
            warehouse,
            {spec: warehouse.table(spec).snapshot() for spec in _HISTORY_TABLES},
        )

    @classmethod
    def behind(cls, warehouse: Warehouse, rollup: TableSpec) -> _HistorySnapshots:
        """Return the snapshots a rollup was built from, or empty ones if it was never built."""
        versions = (
            warehouse.table(rollup).snapshot().notes.get(_SOURCE_VERSIONS_KEY, {})
        )
        tables = (warehouse.table(spec) for spec in _HISTORY_TABLES)
        return cls(
            warehouse,
            {t.spec: t.snapshot(versions.get(t.spec.name, 0)) for t in tables},
        )

    @property
    def versions(self) -> dict[str, int]:
        return {
            spec.name: snapshot.version for spec, snapshot in self.snapshots.items()
        }

    def read(self, years: Collection[str] | None = None) -> HistoryTables:
        table = self.warehouse.table
        snapshots = self.snapshots
        return HistoryTables(
            daily=table(DIAS).read(years, snapshots[DIAS]),
            monthly=table(MESES).read(years, snapshots[MESES]),
            stations=table(BASES).read(at=snapshots[BASES]),
        )

    def _beyond(
        self, other: _HistorySnapshots, reassigned: DataFrame | None
    ) -> HistoryTables:
        """Read the rows in files absent from `other`, plus all rows of `reassigned` stations."""

        def read_changed_rows(spec: TableSpec) -> DataFrame:
            table = self.warehouse.table(spec)
            snapshot = self.snapshots[spec]
            diff = table.only_in(snapshot, other.snapshots[spec])
            if reassigned is None:
                return diff
            return diff.unionByName(
                table.read(at=snapshot).join(reassigned, "base", "left_semi")
            )

        return HistoryTables(
            read_changed_rows(DIAS),
            read_changed_rows(MESES),
            broadcast_if_small(self.read(years=()).stations),
        )

    def weeks_touched_since(self, old: _HistorySnapshots) -> DataFrame:
        stations = (snapshots.read(years=()).stations for snapshots in (old, self))
        reassigned = changes.find_reassigned_stations(*stations).select(
            F.col("id").alias("base")
        )
        if (
            not self.snapshots[BASES].changed_since(old.snapshots[BASES])
            or reassigned.isEmpty()
        ):
            reassigned = None
        else:
            reassigned = broadcast_if_small(reassigned)
        return checkpoint(
            changes.find_affected_weeks(
                old._beyond(self, reassigned), self._beyond(old, reassigned)
            )
        )


def _patch_province_days(
    table: Table, snapshots: _HistorySnapshots, affected_weeks: DataFrame
) -> None:
    week_bounds = F.explode(F.array("lunes", F.date_add("lunes", 6))).alias("day")
    (years,) = (
        affected_weeks.select(week_bounds)
        .agg(F.collect_set(F.year("day").cast("string")))
        .first()
    )
    if years:
        daily_df = changes.recompute_affected_days(
            table.read(), snapshots.read(years), affected_weeks
        )
        table.overwrite(daily_df, notes={_SOURCE_VERSIONS_KEY: snapshots.versions})
    else:
        table.note({_SOURCE_VERSIONS_KEY: snapshots.versions})


def _refresh_province_days(warehouse: Warehouse, full: bool = False) -> None:
    table = warehouse.table(PROV_DIAS)
    old = _HistorySnapshots.behind(warehouse, PROV_DIAS)
    new = _HistorySnapshots.current(warehouse)
    if full or (old.versions != new.versions and not any(old.versions.values())):
        daily, monthly, stations = new.read()
        rollup_df = rollups.province_daily(daily, monthly, broadcast_if_small(stations))
        table.overwrite(rollup_df, notes={_SOURCE_VERSIONS_KEY: new.versions})
    elif any(
        new.snapshots[spec].changed_since(old.snapshots[spec])
        for spec in _HISTORY_TABLES
    ):
        _patch_province_days(table, new, new.weeks_touched_since(old))


def refresh_history_rollups(warehouse: Warehouse, full: bool = False) -> None:
    """Refresh the affected weeks of `prov_dias` (all if `full`), then `prov_semanas` from it.

    Both tables have one row per province and date regardless of station count, and are fully
    overwritten.
    """
    _refresh_province_days(warehouse, full)
    daily_table = warehouse.table(PROV_DIAS)
    weekly_table = warehouse.table(PROV_SEMANAS)
    source = daily_table.snapshot()
    if full or weekly_table.snapshot().notes != source.notes:
        weekly_table.overwrite(
            rollups.province_weekly(daily_table.read(at=source)), notes=source.notes
        )
    _replace_views(warehouse, _history_relations)


def refresh_affected_weeks(warehouse: Warehouse) -> DataFrame:
    """Refresh only the weeks that may be affected by changes since the last refresh.

    Returns those weeks as a change set, with `removed` set where no data remains. Applying it to a
    copy of the previous rollup, such as in a database or cache, produces the new rollup.
    """
    daily_table = warehouse.table(PROV_DIAS)
    weekly_table = warehouse.table(PROV_SEMANAS)
    old = _HistorySnapshots.behind(warehouse, PROV_SEMANAS)
    new = _HistorySnapshots.current(warehouse)
    affected_weeks = new.weeks_touched_since(old)
    existing_df = weekly_table.read()
    if daily_table.snapshot().notes == weekly_table.snapshot().notes:
        _patch_province_days(daily_table, new, affected_weeks)
    else:
        _refresh_province_days(warehouse)
    changes_df = checkpoint(
        changes.recompute_affected_weeks(
            existing_df, daily_table.read(), affected_weeks
        )
    )
    if daily_table.snapshot().notes != weekly_table.snapshot().notes:
        upserts_df = changes_df.filter(~F.col("removed")).drop("removed")
        merged_df = filter_new_rows(
            changes_df, existing_df, changes.PROVINCE_WEEK_KEY
        ).unionByName(upserts_df)
        weekly_table.overwrite(merged_df, notes=daily_table.snapshot().notes)
    _replace_views(warehouse, _history_relations)
    return changes_df


def refresh_partitions(
    source: Table,
    rollup: Table,
    aggregate: Callable[[DataFrame], DataFrame],
    full: bool = False,
) -> None:
    """Recompute the rollup partitions whose corresponding source partitions changed."""
    old = source.snapshot(rollup.snapshot().notes.get(_SOURCE_VERSIONS_KEY, 0))
    new = source.snapshot()
    if full or old != new:
        partitions = None if full else new.changed_since(old)
        rollup.overwrite(
            aggregate(source.read(partitions, new)),
            partitions,
            {_SOURCE_VERSIONS_KEY: new.version},
        )


def refresh_forecast_rollups(warehouse: Warehouse, full: bool = False) -> None:
    """Refresh `mun_prediccion` for the municipality-days whose forecasts changed."""
    forecasts = warehouse.table(PREDICCION)
    rollup = warehouse.table(MUN_PREDICCION)
    old = forecasts.snapshot(rollup.snapshot().notes.get(_SOURCE_VERSIONS_KEY, 0))
    new = forecasts.snapshot()
    if full or not old.writes:
        refresh_partitions(forecasts, rollup, rollups.municipality_forecast, full)
    elif changed_weeks := new.changed_since(old):
        key_cols = list(MUN_PREDICCION.key)
        changed_df = changes.diff_rows(
            forecasts.only_in(old, new), forecasts.only_in(new, old)
        )
        changed_keys = checkpoint(changed_df.select(*key_cols).distinct())
        affected_df = forecasts.read(changed_weeks, new).join(
            changed_keys, key_cols, "left_semi"
        )
        rollup.patch(
            changed_keys,
            rollups.municipality_forecast(affected_df),
            {_SOURCE_VERSIONS_KEY: new.version},
        )
    _replace_views(warehouse, _forecast_relations)


def _history_relations(
    warehouse: Warehouse, _as_of: date | None
) -> dict[str, DataFrame]:
    return {spec.name: warehouse.read(spec) for spec in (PROV_DIAS, PROV_SEMANAS)}


def _forecast_relations(
    warehouse: Warehouse, as_of: date | None
) -> dict[str, DataFrame]:
    municipality_df = warehouse.read(MUN_PREDICCION)
    province_df = rollups.province_forecast(municipality_df)
    start_date = as_of or datetime.now(ZoneInfo(FEED_TIME_ZONE)).date()
    return {
        MUN_PREDICCION.name: municipality_df,
        "prov_prediccion": province_df,
        "prov_semana_prediccion": rollups.province_outlook(province_df, start_date),
    }


def serving_relations(
    warehouse: Warehouse, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Return the serving layer: three stored rollups and two views over `mun_prediccion`.

    The outlook starts on `as_of`, which defaults to today.
    """
    return _history_relations(warehouse, as_of) | _forecast_relations(warehouse, as_of)


def _get_published_state(warehouse: Warehouse) -> dict[str, str | None]:
    return json.loads(warehouse.spark.conf.get(_PUBLISHED_VIEWS_SETTING, "{}"))


def is_published(warehouse: Warehouse) -> bool:
    """Return whether the session's five serving views point to this warehouse."""
    return warehouse.root.uri in _get_published_state(warehouse)


def _replace_views(
    warehouse: Warehouse,
    build_views: Callable[[Warehouse, date | None], dict[str, DataFrame]],
) -> list[str]:
    if not is_published(warehouse):
        return []
    as_of = _get_published_state(warehouse)[warehouse.root.uri]
    views = build_views(warehouse, as_of and date.fromisoformat(as_of))
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def publish_views(warehouse: Warehouse, as_of: date | None = None) -> list[str]:
    """Register the serving relations as temporary views and return their names.

    Every later refresh of this warehouse in the same session updates the views.
    """
    warehouse.spark.conf.set(
        _PUBLISHED_VIEWS_SETTING, json.dumps({warehouse.root.uri: as_of and str(as_of)})
    )
    return _replace_views(warehouse, serving_relations)
