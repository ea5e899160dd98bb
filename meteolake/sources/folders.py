"""Distributed listing, reading and writing of large numbers of small gzipped files.

Historical data is partitioned by station and year. Spark's built-in reader holds every file status
on the driver, and its writer commits partitions there sequentially, so neither scales with more
executors. Here the file listing is a DataFrame, and each task opens its own files through PyArrow.
"""

from __future__ import annotations

import codecs
import gzip
import re
import sys
import uuid
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice, repeat
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.paths import DATA_SUFFIX, HIVE_DEFAULT_PARTITION
from meteolake.runtime import checkpoint_to_parquet
from meteolake.sources.filesystem import Location

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRIES_PER_TASK = 500
_BYTES_PER_TASK = 8 * 2**20
_OPEN_COST_BYTES = 1024
_CHUNK_BYTES = 2**16
_BATCH_ROWS = 4_096

# File names that Spark's reader ignores, and characters that its writer escapes in partition paths.
_HIDDEN_NAME_PATTERN = re.compile(r"(?s)\..*|_[^=]*|.*\._COPYING_")
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def arrow_uri(root: Location) -> str:
    return re.sub(r"\As3a:", "s3:", root.uri)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _iter_batches(
    rows: Iterator[tuple], *column_names: str
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*batch_rows)], names=column_names
        )


def _split_lines(stream: pa.NativeFile) -> Iterator[bytes]:
    """Yield lines split on CR, LF or CRLF, stripping any BOM, to match Spark's text reader."""
    remainder = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    while chunk := stream.read(max(_CHUNK_BYTES, len(remainder))):
        *complete_lines, remainder = (remainder + chunk).splitlines(keepends=True)
        yield from (line.rstrip(b"\r\n") for line in complete_lines)
    yield from remainder.splitlines()


def _escape_partition_value(value: str | None) -> str:
    return (
        _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
        if value
        else HIVE_DEFAULT_PARTITION
    )


@dataclass(frozen=True)
class ArrowFileStore:
    """PyArrow-backed access to the files under a root URI. All paths are relative to the root."""

    uri: str

    @classmethod
    def under(cls, root: Location) -> ArrowFileStore | None:
        """Return a store for `root`, or None if PyArrow cannot find it (e.g. Hadoop-only URIs)."""
        try:
            fs, path = FileSystem.from_uri(arrow_uri(root))
            is_directory = fs.get_file_info(path).type == FileType.Directory
        except (pa.ArrowException, OSError):
            return None
        return cls(arrow_uri(root)) if is_directory else None

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        fs, root = FileSystem.from_uri(self.uri)
        entries = fs.get_file_info(
            FileSelector(f"{root}/{directory}", allow_not_found=True)
        )
        return sorted(entry.base_name for entry in entries)

    def files(
        self,
        spark: SparkSession,
        base_paths: Sequence[str],
        child_names: Collection[str] | None = None,
    ) -> DataFrame:
        """Snapshot `file_path`, `modified_at` and `n_bytes` for files at or under `base_paths`.

        If `child_names` is given, only those direct children of each base path are visited.
        """

        def walk(
            fs: FileSystem, entry: FileInfo, allowed_names: Collection[str] | None
        ) -> Iterator:
            if _HIDDEN_NAME_PATTERN.fullmatch(entry.base_name):
                return
            if entry.type == FileType.Directory:
                for child in fs.get_file_info(FileSelector(entry.path)):
                    if allowed_names is None or child.base_name in allowed_names:
                        yield from walk(fs, child, None)
            elif entry.size:
                yield entry

        def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(self.uri)
            file_rows = (
                (file.path.removeprefix(f"{root}/"), file.mtime_ns // 10**6, file.size)
                for (base_path,) in _iter_rows(batches)
                for file in walk(
                    fs, fs.get_file_info(f"{root}/{base_path}"), child_names
                )
            )
            return _iter_batches(file_rows, "file_path", "modified_at", "n_bytes")

        sc = spark.sparkContext
        paths_rdd = sc.parallelize(
            list(zip(base_paths)), len(base_paths) // _ENTRIES_PER_TASK + 1
        )
        files_df = spark.createDataFrame(paths_rdd, "top string").mapInArrow(
            list_files, "file_path string, modified_at bigint, n_bytes bigint"
        )
        return checkpoint_to_parquet(files_df).withColumn(
            "modified_at", F.timestamp_millis("modified_at")
        )

    def lines(self, files_df: DataFrame) -> DataFrame:
        """Read each `line` of the listed files in order, keeping all columns except `n_bytes`."""

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(self.uri)

            def iter_file_lines(paths: list[str]) -> Iterator[tuple]:
                for file_no, path in enumerate(paths):
                    with fs.open_input_stream(f"{root}/{path}", "detect") as stream:
                        yield from zip(repeat(file_no), _split_lines(stream))

            for file_batch in batches:
                for line_batch in _iter_batches(
                    iter_file_lines(file_batch["file_path"].to_pylist()),
                    "file_no",
                    "line",
                ):
                    yield file_batch.take(line_batch["file_no"]).append_column(
                        "line", line_batch["line"]
                    )

        (cost_bytes,) = files_df.agg(F.sum(F.col("n_bytes") + _OPEN_COST_BYTES)).first()
        parallelism = files_df.sparkSession.sparkContext.defaultParallelism
        repartitioned_df = files_df.drop("n_bytes").repartition(
            max(parallelism, (cost_bytes or 0) // _BYTES_PER_TASK)
        )
        schema = repartitioned_df.withColumn("line", F.lit(None).cast("binary")).schema
        return repartitioned_df.mapInArrow(read_files, schema).withColumn(
            "line", F.col("line").cast("string")
        )

    def write(
        self, lines_df: DataFrame, base_path: str, partition_cols: Sequence[str]
    ) -> DataFrame:
        """Write each `line` to its `name=value` partition directory, one data file per directory.

        A directory's lines must be contiguous within one Spark partition. File names are
        deterministic, so task retries are idempotent. Directories that contain any other file are
        skipped, and their partition values are returned as strings.
        """

        def write_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            fs, root = FileSystem.from_uri(self.uri)
            for partition_values, rows in groupby(
                _iter_rows(batches), itemgetter(slice(-1))
            ):
                escaped_values = tuple(map(_escape_partition_value, partition_values))
                directory = "/".join(
                    [
                        root,
                        base_path,
                        *map("=".join, zip(partition_cols, escaped_values)),
                    ]
                )
                # Readers only unescape partition values for `part-` files.
                file_name = (
                    "data" if escaped_values == partition_values else "part-00000"
                ) + DATA_SUFFIX
                fs.create_dir(directory)
                if any(
                    e.base_name != file_name
                    for e in fs.get_file_info(FileSelector(directory))
                ):
                    yield tuple(value or "" for value in partition_values)
                    continue
                # Object store writes are atomic. Local disks need a temporary file and a rename.
                staging_name = (
                    f".{uuid.uuid4().hex}.draft"
                    if fs.type_name == "local"
                    else file_name
                )
                with fs.open_output_stream(
                    f"{directory}/{staging_name}", None
                ) as stream:
                    while text := "".join(
                        f"{row[-1]}\n" for row in islice(rows, _BATCH_ROWS)
                    ):
                        stream.write(gzip.compress(text.encode(), 6, mtime=0))
                if staging_name != file_name:
                    fs.move(f"{directory}/{staging_name}", f"{directory}/{file_name}")

        skipped_df = lines_df.select(
            *(F.col(n).cast("string") for n in partition_cols), "line"
        ).mapInArrow(
            lambda batches: _iter_batches(write_partitions(batches), *partition_cols),
            ", ".join(f"{name} string" for name in partition_cols),
        )
        return checkpoint_to_parquet(skipped_df)
