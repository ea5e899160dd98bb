"""Keyed Parquet tables with atomic commits.

Overwriting Parquet partitions in place is not atomic, so a write goes to a new folder and then
publishes a small commit file that lists the folders of each partition:

    <table>/data/<write id>/part=2024/*.parquet
    <table>/commits/00000007.json

Readers use the latest commit. An interrupted job leaves only unreferenced folders behind.
A merge reads only the partitions in its batch, writes only changed rows, and rewrites only the
files that contain replaced rows (copy-on-write). A table supports one writer at a time; a commit
fails if its version already exists.
"""

from __future__ import annotations

import copy
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from operator import gt, lt, ne
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from meteolake.functions.rows import row_hash
from meteolake.operators.merge import (
    deduplicate_by_key,
    require_unique_keys,
    filter_new_rows,
)
from meteolake.runtime import cached, checkpoint, empty_dataframe
from meteolake.schemas import ARRIVAL, TableSpec, to_ddl
from meteolake.sources.filesystem import Location
from meteolake.sources.splits import read_in_small_splits

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"
_FILE, _ROW = "_file", "_row"

# Sorted keys compress so well that Spark's file-size estimate would broadcast millions of them.
# Force a sort-merge join instead.
_SORT_MERGE_HINT = "merge"

# Broadcast threshold for deletion vectors, in blocks of 64 64-bit words (at most 1 KB per block).
_BROADCAST_BLOCKS = 100_000

# Entries per partition: a write ID for all its files there, or `<write id>/<file name>` for one.
Writes = Mapping[str, list[str]]
CommitMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class Snapshot:
    """A table version: the writes that make up each partition, and the commit metadata."""

    version: int = 0
    writes: Writes = field(default_factory=dict)
    notes: CommitMetadata = field(default_factory=dict)

    def changed_since(self, previous: Snapshot) -> set[str]:
        """Return the partitions whose files changed since a previous snapshot."""
        before, after = previous.writes, self.writes
        return {
            name for name in {*before, *after} if before.get(name) != after.get(name)
        }


@dataclass(frozen=True)
class WriteResult:
    """The output files, row count and observed metrics of a single write."""

    writes: Writes
    n_rows: int
    observed: Mapping[str, Any]


class Table:
    def __init__(self, root: Location, spec: TableSpec):
        self.spark = root.spark
        self.spec = spec
        self.location = root / spec.name
        self._before_commit: Callable[[], object] = lambda: None

    def after(self, pre_commit_hook: Callable[[], object]) -> Table:
        """Return a copy of this table handle that calls `pre_commit_hook` before each commit."""
        table = copy.copy(self)
        table._before_commit = pre_commit_hook
        return table

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the given version, defaulting to the latest. Version 0 is the empty table."""
        version = self._newest_version() if version is None else version
        if not version:
            return Snapshot()
        return Snapshot(**json.loads(self._commit_file(version).read_text()))

    def read(
        self,
        partitions: Collection[str] | None = None,
        at: Snapshot | WriteResult | None = None,
    ) -> DataFrame:
        """Read the current rows, or those of a specific snapshot or write."""
        return self._scan((at or self.snapshot()).writes, partitions).drop(
            ARRIVAL, _FILE, _ROW
        )

    def only_in(self, snapshot: Snapshot, other: Snapshot) -> DataFrame:
        """Read the files in `snapshot` but not in `other`: a superset of the changed rows."""
        writes = {}
        for name in snapshot.changed_since(other):
            entries, other_entries = (
                set(s.writes.get(name, ())) for s in (snapshot, other)
            )
            other_files = self._files(name, other_entries - entries)
            writes[name] = self._except(
                name, sorted(entries - other_entries), other_files
            )
        return self.read(at=Snapshot(writes=writes))

    def newer(self, rows: DataFrame) -> DataFrame:
        """Return the rows that have a new key or arrived after the stored row with their key."""
        key = list(self.spec.key)
        stored_arrival = F.col("_seen")
        existing = self._scan(self.snapshot().writes).select(
            *key, F.col(ARRIVAL).alias("_seen")
        )
        joined = rows.join(existing.hint(_SORT_MERGE_HINT), key, "left")
        return joined.filter(
            stored_arrival.isNull() | (F.col(ARRIVAL) > stored_arrival)
        ).drop("_seen")

    def note(self, notes: CommitMetadata) -> None:
        """Commit metadata without changing any data."""
        base = self.snapshot()
        self._commit(base, base.writes, notes)

    def overwrite(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        notes: CommitMetadata | None = None,
    ) -> WriteResult:
        """Overwrite the table or the given partitions, validating key uniqueness before commit."""
        base = self.snapshot()
        result = self._write(rows)
        require_unique_keys(self._scan(result.writes), self.spec.key)
        replaced = base.writes if partitions is None else partitions
        retained = {
            name: writes for name, writes in base.writes.items() if name not in replaced
        }
        self._commit(base, {**retained, **result.writes}, notes)
        return result

    def upsert(
        self,
        batch: DataFrame,
        *,
        known_unique: bool = False,
        in_slices: bool = False,
        observe: Sequence[Column] = (),
        notes: CommitMetadata | None = None,
    ) -> WriteResult:
        """Insert rows with new keys and fully replace matching rows. Other rows are unchanged.

        Identical rows with the same arrival are not rewritten. A batch with duplicate or null keys
        is rejected, unless `known_unique` skips that check. With `in_slices`, a write to an empty
        table keeps the batch's existing partitioning to avoid a shuffle.
        """
        if not known_unique:
            require_unique_keys(batch, self.spec.key)
        return self._contest(batch, self._fingerprint(), ne, observe, notes, in_slices)

    def patch(
        self, keys: DataFrame, rows: DataFrame, notes: CommitMetadata | None = None
    ) -> WriteResult:
        """Delete the rows matching `keys` and insert `rows`, whose keys must be among them."""
        base = self.snapshot()
        with self._stored_beside(keys, base) as existing:
            retained = self._without(
                base, existing.join(keys, list(self.spec.key), "left_semi")
            )
        result = self._write(rows)
        self._commit(base, _merge_writes(retained, result.writes), notes)
        return result

    def insert_new(
        self,
        batch: DataFrame,
        *,
        known_unique: bool = False,
        in_slices: bool = False,
        observe: Sequence[Column] = (),
        notes: CommitMetadata | None = None,
    ) -> WriteResult:
        """Insert one row for each new key. Existing files are never rewritten.

        If the table has no key columns, every row is appended. See `upsert` for `in_slices`.
        """
        base, key = self.snapshot(), self.spec.key
        if key and not known_unique:
            batch = deduplicate_by_key(batch, key)
        with self._stored_beside(batch, base) as existing:
            new_rows = filter_new_rows(existing, batch, key) if key else batch
            result = self._write(
                new_rows, observe, rebalance=bool(base.writes) or not in_slices
            )
        self._commit(base, _merge_writes(base.writes, result.writes), notes)
        return result

    def merge(self, batch: DataFrame, keep: Literal["newest", "oldest"]) -> WriteResult:
        """Merge a batch with unique keys, keeping the newest or oldest row per key by arrival.

        The merge is independent of batch order and idempotent: replaying a batch writes
        nothing.
        """
        return self._contest(batch, F.col(ARRIVAL), {"newest": gt, "oldest": lt}[keep])

    def compact(self, max_writes: int = 8) -> WriteResult:
        """Compact partitions fragmented by many small writes, without changing any rows."""
        base = self.snapshot()
        fragmented = {
            name
            for name, writes in base.writes.items()
            if len(_get_write_ids(writes)) > max_writes
        }
        result = self._write(self._scan(base.writes, fragmented, traced=True))
        self._commit(base, {**base.writes, **result.writes})
        return result

    def unused_folders(self) -> list[str]:
        """List data folders not in the latest commit: old versions and interrupted writes.

        Nothing is deleted here. The list is meant for the storage retention policy. Call this only
        between jobs, because a pending refresh still diffs against the previous version.
        """
        writes = self.snapshot().writes
        referenced = set(
            self._paths(
                {name: _get_write_ids(entries) for name, entries in writes.items()}
            )
        )
        data_dir = self.location / "data"
        folders = (
            f"{data_dir.path}/{write_id}/{name}"
            for write_id in data_dir.names()
            for name in (data_dir / write_id).names()
            if name != "_SUCCESS"
        )
        return [folder for folder in folders if folder not in referenced]

    def _commit_file(self, version: int) -> Location:
        return self.location / f"commits/{version:08d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are consecutive from 1, so there is no need to list every commit.
        """

        def is_missing(version: int) -> bool:
            return not self._commit_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _partition(self) -> Column:
        partition_fn = self.spec.partition_by
        return partition_fn() if partition_fn else F.lit(_DEFAULT_PARTITION)

    @contextmanager
    def _stored_beside(self, batch: DataFrame, base: Snapshot) -> Iterator[DataFrame]:
        """Yield the existing rows in the batch's partitions, caching the batch when pruning."""
        if not (base.writes and self.spec.partition_by):
            yield self._scan(base.writes).hint(_SORT_MERGE_HINT)
            return
        with cached(batch):
            # Partitions are date ranges, so there are few to collect regardless of the row count.
            values = batch.select(self._partition().alias(_PARTITION_COLUMN)).distinct()
            names = {
                name
                for (name,) in values.select(
                    F.col(_PARTITION_COLUMN).cast("string")
                ).collect()
            }
            yield self._scan(base.writes, names).hint(_SORT_MERGE_HINT)

    def _fingerprint(self) -> Column:
        types = self.spec.stored_types.items()
        return row_hash(
            F.col(name).cast(dtype)
            for name, dtype in types
            if name not in self.spec.key
        )

    def _contest(
        self,
        batch: DataFrame,
        compare_col: Column,
        should_replace: Callable[[Column, Column], Column],
        observe: Sequence[Column] = (),
        notes: CommitMetadata | None = None,
        in_slices: bool = False,
    ) -> WriteResult:
        """Upsert the rows that are new or satisfy `should_replace(new, existing)` on `compare_col`.

        For existing rows, only the key, comparison value, file path and row index are shuffled.
        """
        base = self.snapshot()
        key = list(self.spec.key)
        existing_value = F.col("_rival")
        if not base.writes:
            result = self._write(batch, observe, rebalance=not in_slices)
            self._commit(base, result.writes, notes)
            return result
        with self._stored_beside(batch, base) as existing:
            target = existing.select(*key, compare_col.alias("_rival"), _FILE, _ROW)
            joined = batch.join(target, key, "left")
            with cached(
                joined.filter(
                    existing_value.isNull()
                    | should_replace(compare_col, existing_value)
                )
            ) as upserts:
                result = self._write(upserts, observe)
                retained = self._without(base, upserts.filter(F.col(_FILE).isNotNull()))
        self._commit(base, _merge_writes(retained, result.writes), notes)
        return result

    def _without(self, base: Snapshot, deletes: DataFrame) -> Writes:
        """Delete rows by file and row index, and return the table's updated writes.

        The affected files are rewritten without a shuffle.
        """
        block = F.shiftright(_ROW, 12)
        word = F.shiftright(_ROW, 6)
        bit_mask = F.expr(f"shiftleft(1L, int({_ROW} % 64))")
        deletion_vectors = checkpoint(
            deletes.groupBy(_FILE, block.alias("_block"), word.alias("word"))
            .agg(F.bit_or(bit_mask).alias("bits"))
            .groupBy(_FILE, "_block")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias(
                    "_lost"
                )
            )
        )
        n_blocks, files = deletion_vectors.agg(
            F.count("*"), F.collect_set(_FILE)
        ).first()
        affected_files = {}
        for write_id, folder, file in (path.split("/") for path in files):
            name = folder.removeprefix(f"{_PARTITION_COLUMN}=")
            affected_files.setdefault(name, []).append(f"{write_id}/{file}")
        if not affected_files:
            return base.writes
        deletion_vectors = deletion_vectors.hint(
            "broadcast" if n_blocks <= _BROADCAST_BLOCKS else _SORT_MERGE_HINT
        )
        rewritten = self._write(
            self._scan(affected_files, traced=True)
            .withColumn("_block", block)
            .join(deletion_vectors, [_FILE, "_block"], "left")
            .filter(
                F.coalesce(F.try_element_at("_lost", word), F.lit(0)).bitwiseAND(
                    bit_mask
                )
                == 0
            ),
            rebalance=False,
        )
        retained = {
            p: self._except(p, entries, affected_files.get(p, ()))
            for p, entries in base.writes.items()
        }
        return _merge_writes(
            {name: entries for name, entries in retained.items() if entries},
            rewritten.writes,
        )

    def _files(self, partition: str, entries: Collection[str]) -> set[str]:
        """Expand a partition's entries into individual Parquet files."""
        files = {entry for entry in entries if "/" in entry}
        for write_id in set(entries) - files:
            names = (
                self.location / f"data/{write_id}/{_PARTITION_COLUMN}={partition}"
            ).names()
            files |= {
                f"{write_id}/{name}" for name in names if name.endswith(".parquet")
            }
        return files

    def _except(
        self, partition: str, entries: list[str], files: Collection[str]
    ) -> list[str]:
        """Exclude `files` from a partition's entries, expanding only the affected writes."""
        affected_ids = set(entries) & set(_get_write_ids(files))
        return sorted(
            (set(entries) - affected_ids | self._files(partition, affected_ids))
            - set(files)
        )

    def _paths(
        self, writes: Writes, partitions: Collection[str] | None = None
    ) -> list[str]:
        return [
            f"{self.location.path}/data/{write_id}/{_PARTITION_COLUMN}={name}{slash}{file}"
            for name, entries in writes.items()
            if partitions is None or name in partitions
            for write_id, slash, file in (entry.partition("/") for entry in entries)
        ]

    def _scan(
        self,
        writes: Writes,
        partitions: Collection[str] | None = None,
        traced: bool = False,
    ) -> DataFrame:
        """Read rows with their file path and row index, plus provenance columns if `traced`."""
        schema = to_ddl(
            {**self.spec.stored_types, **(self.spec.provenance if traced else {})}
        )
        if not (paths := self._paths(writes, partitions)):
            return empty_dataframe(
                self.spark, f"{schema}, {_FILE} string, {_ROW} bigint"
            )
        file_path = F.substring_index("_metadata.file_path", "/", -3)
        position_cols = {_FILE: file_path, _ROW: F.col("_metadata.row_index")}
        return read_in_small_splits(
            self.spark,
            lambda s: s.read.schema(schema).parquet(*paths).withColumns(position_cols),
        )

    def _write(
        self, rows: DataFrame, observe: Sequence[Column] = (), rebalance: bool = True
    ) -> WriteResult:
        """Write rows to a new folder, sorted by key so that Parquet statistics prune reads."""
        write_id = uuid.uuid4().hex
        folder = self.location / f"data/{write_id}"
        observation = Observation()
        # Rebalancing splits large partitions across tasks and coalesces small ones. Hash
        # partitioning keeps row placement deterministic when a task is retried.
        rebalance_cols = (
            [_PARTITION_COLUMN]
            if self.spec.partition_by
            else self.spec.key or self.spec.columns
        )
        provenance = [name for name in self.spec.provenance if name in rows.columns]
        rows = rows.withColumn(_PARTITION_COLUMN, self._partition())
        (
            (rows.hint("rebalance", *rebalance_cols) if rebalance else rows)
            .observe(observation, F.count("*").alias("n_rows"), *observe)
            .select(*self.spec.stored_types, *provenance, _PARTITION_COLUMN)
            .sortWithinPartitions(_PARTITION_COLUMN, *self.spec.key)
            .write.partitionBy(_PARTITION_COLUMN)
            .parquet(folder.path)
        )
        prefix = f"{_PARTITION_COLUMN}="
        names = [
            name.removeprefix(prefix)
            for name in folder.names()
            if name.startswith(prefix)
        ]
        metrics = dict(observation.get) if names else {}
        return WriteResult(
            {name: [write_id] for name in names}, metrics.pop("n_rows", 0), metrics
        )

    def _commit(
        self, base: Snapshot, writes: Writes, notes: CommitMetadata | None = None
    ) -> None:
        self._before_commit()
        snapshot = Snapshot(base.version + 1, writes, {**base.notes, **(notes or {})})
        if (snapshot.writes, snapshot.notes) != (base.writes, base.notes):
            self._commit_file(snapshot.version).create_text(
                json.dumps(asdict(snapshot))
            )


def _get_write_ids(entries: Collection[str]) -> list[str]:
    return sorted({entry.partition("/")[0] for entry in entries})


def _merge_writes(first: Writes, second: Writes) -> Writes:
    return {
        name: [*first.get(name, []), *second.get(name, [])]
        for name in {**first, **second}
    }
