"""The scheduled job: run an incremental load, then refresh the rollups."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.operators import curate, incremental, quality
from meteolake.operators.incremental import ReadFilter
from meteolake.operators.merge import PRECEDENCE, upsert_replace
from meteolake.plans import collect, load, refresh
from meteolake.plans.collect import CollectionReport
from meteolake.plans.load import LoadReport
from meteolake.runtime import cached, checkpoint, run_concurrently
from meteolake.schemas import (
    ARRIVAL,
    BASES,
    FIRST_YEAR,
    FORECASTS,
    HISTORY,
    LOOKBACK_DAYS,
    PREDICCION,
    STATIONS,
    Dataset,
    TableSpec,
)
from meteolake.sources.captures import API_RESPONSES, FORECAST_DOCS, Captures
from meteolake.sources.lake import Lake, folder_columns
from meteolake.sources.table import CommitMetadata
from meteolake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Metadata-only table: tracks which landed data has been loaded and refreshed, per lake and dataset.
_LOAD_STATE_TABLE = TableSpec("loaded_landings", (), {})


class RawSource(Protocol):
    """A source of raw records for a load, such as a `Lake` or `Captures`."""

    def lines(
        self, dataset: Dataset, read_filter: ReadFilter = ReadFilter()
    ) -> DataFrame: ...


class DataQualityError(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined or stored as null."""


@dataclass(frozen=True)
class UpdateOptions:
    """Options for a warehouse update.

    `full_reload` also reads closed years and old forecast issues. `strict` fails on invalid input.
    A run on the same date as the previous one is a retry, unless its `source_version` differs.
    """

    first_year: int = FIRST_YEAR
    lookback_days: int = LOOKBACK_DAYS
    full_reload: bool = False
    strict: bool = False
    source_version: str = ""


def _select_history(
    warehouse: Warehouse,
    source: RawSource,
    dataset: Dataset,
    as_of: date,
    options: UpdateOptions,
) -> tuple[DataFrame, CommitMetadata]:
    """Return the history records to load and commit metadata listing their years.

    The table is partitioned by year, so the commit shows which years exist. A retry on the same
    date re-reads the recorded years, so deduplication keeps the same rows as the first attempt.
    """
    if options.full_reload:
        return source.lines(dataset), {}
    snapshot = warehouse.table(dataset.table).snapshot()
    years = incremental.get_years_to_reload(
        [int(y) for y in snapshot.writes], as_of, options.first_year
    )
    run_key = [as_of.isoformat(), options.source_version]
    if snapshot.notes.get("run") == run_key:
        years = sorted({*years, *snapshot.notes["years"]})
    return source.lines(dataset, ReadFilter(years=years)), {
        "run": run_key,
        "years": years,
    }


def _select_forecasts(
    warehouse: Warehouse, source: RawSource, options: UpdateOptions
) -> tuple[DataFrame, CommitMetadata]:
    """Return the forecast records to load and commit metadata with the latest stored issue date.

    This watermark lets the next run look for a newer issue only in the partitions changed since.
    """
    if options.full_reload:
        return source.lines(FORECASTS), {}
    table = warehouse.table(PREDICCION)
    snapshot = table.snapshot()
    version, previous_watermark = snapshot.notes.get("newest_issue", (0, None))
    changed_df = table.read(snapshot.changed_since(table.snapshot(version)), snapshot)
    candidates = [
        previous_watermark and date.fromisoformat(previous_watermark),
        incremental.get_latest_issue_date(changed_df),
    ]
    watermark = max(filter(None, candidates), default=None)
    cutoff = incremental.lookback_cutoff(watermark, options.lookback_days)
    df = source.lines(FORECASTS, ReadFilter(cutoff=cutoff))
    return df, {"newest_issue": [snapshot.version, str(watermark)]} if watermark else {}


def _require_clean(warehouse: Warehouse, inputs: dict[Dataset, DataFrame]) -> None:
    """Raise `DataQualityError` with counts per table and reason if any records are invalid.

    Covers both the input a load would reject and the violations found by the constraint checks.
    """
    stations = warehouse.read(BASES)
    if STATIONS in inputs:
        stations = upsert_replace(
            stations, curate.curate_stations(inputs[STATIONS]), BASES.key
        )
    error_counts = {
        f"{dataset.table.name}.{reason}": n_records
        for dataset, df in inputs.items()
        for check in (curate.fault_counts, quality.violation_counts)
        for reason, n_records in check(df, stations, dataset).collect()
    }
    if error_counts:
        raise DataQualityError(
            f"nothing was loaded: {dict(sorted(error_counts.items()))}"
        )


def load_changes(
    warehouse: Warehouse,
    source: RawSource,
    datasets: Sequence[Dataset],
    as_of: date,
    options: UpdateOptions = UpdateOptions(),
) -> list[LoadReport]:
    """Load stations first, then open and missing history years and recent forecasts."""
    if not datasets:
        raise ValueError("choose at least one dataset")
    history = {
        dataset: _select_history(warehouse, source, dataset, as_of, options)
        for dataset in datasets
        if dataset in HISTORY
    }
    inputs = {dataset: df for dataset, (df, _) in history.items()}
    tasks = [
        partial(load.load_history, warehouse, d, *args) for d, args in history.items()
    ]
    if history or STATIONS in datasets:
        inputs[STATIONS] = source.lines(STATIONS)
    if FORECASTS in datasets:
        inputs[FORECASTS], metadata = _select_forecasts(warehouse, source, options)
        tasks.append(
            partial(load.load_forecasts, warehouse, inputs[FORECASTS], metadata)
        )
    with ExitStack() as stack:
        # Cache lake input: it is expensive to parse and is read for both rejected and valid rows.
        if not isinstance(source, Captures):
            for dataset in inputs.keys() - {STATIONS}:
                stack.enter_context(cached(inputs[dataset]))
        if options.strict:
            _require_clean(warehouse, inputs)
        station_reports = (
            [load.load_stations(warehouse, inputs[STATIONS])]
            if STATIONS in inputs
            else []
        )
        return station_reports + run_concurrently(warehouse.spark, *tasks)


def refresh_rollups(
    warehouse: Warehouse, datasets: Sequence[Dataset], full: bool = False
) -> None:
    """Refresh the rollups that depend on the given datasets."""
    refresh_fns = {
        (
            refresh.refresh_forecast_rollups
            if d is FORECASTS
            else refresh.refresh_history_rollups
        )
        for d in datasets
    }
    run_concurrently(
        warehouse.spark, *(partial(fn, warehouse, full) for fn in refresh_fns)
    )


def run_update(
    warehouse: Warehouse,
    source: RawSource,
    datasets: Sequence[Dataset],
    as_of: date,
    options: UpdateOptions = UpdateOptions(),
) -> list[LoadReport]:
    """Bring a warehouse up to date with its raw source.

    The job keeps no state outside the tables, so it is safe to rerun after a failure at any point.
    """
    reports = load_changes(warehouse, source, datasets, as_of, options)
    refresh_rollups(warehouse, datasets)
    return reports


def run_collection(
    captures: Captures,
    lake: Lake,
    datasets: Sequence[Dataset],
    resume_as_of: date | None = None,
) -> list[CollectionReport]:
    """Land new data for the given datasets, including stations whenever history is collected.

    With `resume_as_of`, skip years that are closed as of that date and already covered.
    """
    if not datasets:
        raise ValueError("choose at least one dataset")
    if any(dataset is not FORECASTS for dataset in datasets):
        collect.collect_stations(lake, captures.lines(STATIONS))
    tasks = []
    if history := [dataset for dataset in datasets if dataset in HISTORY]:
        responses = captures.read(API_RESPONSES)
        if resume_as_of:
            covered = checkpoint(collect.covered_years(lake))
            responses = collect.still_needed(responses, covered, resume_as_of)
        tasks.append(partial(collect.collect_history, lake, responses, history))
    if FORECASTS in datasets:
        tasks.append(
            partial(collect.collect_forecasts, lake, captures.read(FORECAST_DOCS))
        )
    return run_concurrently(lake.spark, *tasks)


@dataclass(frozen=True)
class ExternalLakeSource:
    """A raw source backed by a lake that another tool created.

    Timestamps of copied files are unreliable, so records with the same key are ranked by partition
    and then position. Stations are read from all captured inventories, because older files
    reference stations that have since been removed.
    """

    lake: Lake
    captures: Captures

    def lines(
        self, dataset: Dataset, read_filter: ReadFilter = ReadFilter()
    ) -> DataFrame:
        if dataset is STATIONS:
            return self.captures.lines(STATIONS)
        order_cols = (
            *folder_columns(dataset).values(),
            f"{ARRIVAL}.source_id",
            f"{ARRIVAL}.position",
        )
        return self.lake.lines(dataset, read_filter).withColumn(
            PRECEDENCE, F.struct(*order_cols)
        )


def _get_landing_fingerprint(lake: Lake, dataset: Dataset) -> str:
    """Return a fingerprint that changes when new data lands for the dataset or its dependencies."""
    dependencies = [dataset, STATIONS] if dataset in HISTORY else [dataset]
    versions = (
        collect.landed_folders(lake, dep).snapshot().version for dep in dependencies
    )
    return " ".join([lake.root.uri, *map(str, versions)])


def run_end_to_end(
    captures: Captures,
    lake: Lake,
    warehouse: Warehouse,
    datasets: Sequence[Dataset],
    as_of: date,
    options: UpdateOptions = UpdateOptions(),
    *,
    resume: bool = False,
    adopted: bool = False,
) -> list[LoadReport]:
    """Collect into the lake, then update the warehouse from the datasets that have new data.

    `resume` skips closed years that the lake already covers. `adopted` reads the lake as an
    `ExternalLakeSource`. Any data not yet loaded counts as new, so the job recovers from a run that
    was interrupted after collection.
    """
    run_collection(captures, lake, datasets, as_of if resume else None)
    state_table = warehouse.table(_LOAD_STATE_TABLE)
    previous = state_table.snapshot().notes
    current = {d.name: _get_landing_fingerprint(lake, d) for d in datasets}
    empty_fingerprint = f"{lake.root.uri} 0"
    pending = [
        d
        for d in datasets
        if options.full_reload
        or previous.get(d.name, empty_fingerprint) != current[d.name]
    ]
    if not pending:
        log.info("no new data file was written, so the load is skipped")
        return []
    source = ExternalLakeSource(lake, captures) if adopted else lake
    reports = run_update(
        warehouse, source, pending, as_of, replace(options, source_version=str(current))
    )
    state_table.note(current)
    return reports
