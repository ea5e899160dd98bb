"""Load raw lines into the curated tables, committing each table atomically.

Every load quarantines lines with an invalid key and counts the values stored as null because they
could not be converted to their column's type.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.operators import curate
from meteolake.operators.curate import INVALID_COUNT_COLUMN
from meteolake.operators.joins import broadcast_if_small
from meteolake.operators.merge import compare_with_stored
from meteolake.runtime import cached, checkpoint
from meteolake.schemas import ARRIVAL, BASES, PREDICCION, Dataset, TableSpec
from meteolake.sources import transfers
from meteolake.sources.table import CommitMetadata, Table, WriteResult
from meteolake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Counts of inserted or replaced rows, invalid values and quarantined lines for one load."""

    table: str
    n_rows: int
    n_misfits: int
    n_quarantined: int


def _sum_invalid_counts() -> Column:
    return F.sum(INVALID_COUNT_COLUMN).alias(INVALID_COUNT_COLUMN)


def _load(
    warehouse: Warehouse,
    spec: TableSpec,
    merge: Callable[[Table], WriteResult],
    rejected_df: DataFrame,
) -> LoadReport:
    result, n_quarantined = warehouse.load(spec, merge, rejected_df)
    report = LoadReport(
        spec.name,
        result.n_rows,
        result.observed.get(INVALID_COUNT_COLUMN, 0),
        n_quarantined,
    )
    log.info("%s", report)
    return report


def load_stations(warehouse: Warehouse, lines: DataFrame) -> LoadReport:
    """Upsert stations by id from converted inventory lines. Stations are never deleted."""
    stations = curate.curate_stations(lines)
    return _load(
        warehouse,
        BASES,
        lambda table: table.upsert(stations),
        curate.get_rejected_stations(lines),
    )


def load_history(
    warehouse: Warehouse,
    dataset: Dataset,
    lines: DataFrame,
    notes: CommitMetadata | None = None,
) -> LoadReport:
    """Upsert daily or monthly rows by station and date. Stations must be loaded first."""
    stations = broadcast_if_small(warehouse.read(BASES))

    def merge(table: Table) -> WriteResult:
        is_initial_load = not table.snapshot().writes
        curated_df = curate.curate_history(
            lines,
            stations,
            dataset,
            count_misfits=True,
            decode_first=True,
            in_slices=is_initial_load,
        )
        return table.upsert(
            curated_df,
            known_unique=True,
            in_slices=is_initial_load,
            observe=[_sum_invalid_counts()],
            notes=notes,
        )

    return _load(
        warehouse,
        dataset.table,
        merge,
        curate.get_rejected_history(lines, stations, dataset),
    )


def backfill_history(
    warehouse: Warehouse, dataset: Dataset, lines: DataFrame
) -> DataFrame:
    """Backfill a table from all of its raw lines and return the `inserted` or `updated` rows.

    Only files affected by changes are rewritten, so the next refresh compares only those files.
    """
    table = warehouse.table(dataset.table)
    stations = broadcast_if_small(warehouse.read(BASES))
    curated_df = curate.curate_history(lines, stations, dataset, decode_first=True)
    compared_df = compare_with_stored(curated_df, table.read(), table.spec.key)
    changed_df = checkpoint(compared_df.filter(F.col("status") != "unchanged"))
    table.upsert(changed_df, known_unique=True)
    return changed_df.drop(ARRIVAL)


def load_forecasts(
    warehouse: Warehouse, lines: DataFrame, notes: CommitMetadata | None = None
) -> LoadReport:
    """Insert forecasts that are not stored yet. Issued forecasts are immutable."""

    def merge(table: Table) -> WriteResult:
        is_initial_load = not table.snapshot().writes
        curated_df = curate.curate_forecasts(
            lines, count_misfits=True, decode_first=True, in_slices=is_initial_load
        )
        return table.insert_new(
            curated_df,
            known_unique=True,
            in_slices=is_initial_load,
            observe=[_sum_invalid_counts()],
            notes=notes,
        )

    return _load(warehouse, PREDICCION, merge, curate.get_rejected_forecasts(lines))


def load_transfer_files(warehouse: Warehouse, files: DataFrame) -> LoadReport:
    """Upsert daily rows from CSV files. Any validation error quarantines the entire file."""
    with cached(transfers.parse_transfer_files(files)) as parsed_df:
        rejected_df = checkpoint(transfers.get_rejected_files(parsed_df))
        accepted_df = transfers.get_accepted_rows(parsed_df, rejected_df)
        return _load(
            warehouse,
            transfers.TRANSFERRED_DAYS,
            lambda table: table.upsert(accepted_df, known_unique=True),
            rejected_df,
        )
