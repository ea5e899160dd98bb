"""Fault injection: crash a job deliberately to verify that a rerun fully recovers."""

from __future__ import annotations

from collections.abc import Callable

from meteolake.schemas import TableSpec
from meteolake.sources.table import CommitMetadata, Snapshot, Table, Writes
from meteolake.sources.warehouse import Warehouse


class _SimulatedCrash(Exception):
    pass


class _CrashingTable(Table):
    def _commit(
        self, base: Snapshot, writes: Writes, notes: CommitMetadata | None = None
    ) -> None:
        raise _SimulatedCrash


class _CrashingWarehouse(Warehouse):
    def __init__(self, warehouse: Warehouse, stop_at: TableSpec):
        super().__init__(warehouse.spark, warehouse.root.path)
        self._stop_at = stop_at

    def table(self, spec: TableSpec) -> Table:
        return (
            _CrashingTable(self.root, spec)
            if spec is self._stop_at
            else super().table(spec)
        )


def simulate_crash_before_commit(
    warehouse: Warehouse, table: TableSpec, job: Callable[[Warehouse], object]
) -> None:
    """Run `job` and abort it after it writes data files for `table` but before it commits them."""
    try:
        job(_CrashingWarehouse(warehouse, table))
    except _SimulatedCrash:
        return
    raise RuntimeError(f"the job finished without writing {table.name}")
