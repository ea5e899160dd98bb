"""The raw data lake: gzipped JSON Lines in Hive-style `name=value` partition directories.

    BASES/*.json.gz
    DIA/base=<id>/year=<yyyy>/*.json.gz                     same layout under MES
    DIA/base=<id>/year=<yyyy>.txt.gz                        marks a year without data
    PREDICCION/elaborado=<time>/provincia=<code>/*.json.gz
    CONTROL/                                                coverage, archive, quarantine

Files written by other tools are read as is, including mixed-case keys, trailing comments and
truncated lines. Spark's partition discovery fails on marker files and infers station `0076` as 76,
so partition values are parsed from file paths. A `ReadFilter` prunes partitions before listing.

Spark escapes colons in directory names and other tools don't, so a forecast issue can have
duplicate directories. For each province, the one with the newer data file supersedes the other.

The partition count grows with the station network, so listing, reading and writing run on the
executors through `ArrowFileStore`. Spark's built-in reader and writer handle small datasets and
file systems that PyArrow cannot access.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import groupby
from operator import or_
from urllib.parse import unquote, urlsplit

from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions import paths
from meteolake.functions.json import extract_fields, parse_object
from meteolake.functions.numbers import NUMBER_PATTERN
from meteolake.functions.rows import arrival, with_pushdown_barrier
from meteolake.functions.text import has_content, matches
from meteolake.operators.incremental import ReadFilter
from meteolake.runtime import empty_dataframe
from meteolake.schemas import (
    ARRIVAL,
    BASES,
    FIRST_YEAR,
    FORECASTS,
    HISTORY,
    STATIONS,
    Dataset,
)
from meteolake.sources.filesystem import Location
from meteolake.sources.folders import ArrowFileStore
from meteolake.sources.warehouse import Warehouse

_FILE_LINES_SCHEMA = (
    "file_path string, modified_at timestamp, n_bytes bigint, line string"
)
_COMMENT = r"(?s)\s*/\*.*\*/\s*"
_SHORT_PLAIN_NUMBER = r"0|-?(?:[1-9][0-9]{0,17}|0(?=\.))(?:\.[0-9]{0,17}[1-9])?"
_SHORT_WHOLE_NUMBER = r"0|-?[1-9][0-9]{0,17}"
_ARRIVAL_FIELDS = ("landed_at", "source_id", "position")
_FOLDER_COUNT_THRESHOLD = 8
_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def folder_columns(dataset: Dataset) -> Mapping[str, str]:
    """Map each partition key to the column that holds its value."""
    return {name: "file_year" if name == "year" else name for name in dataset.folders}


def partition_folder(dataset: Dataset) -> Column:
    """Build the partition path for each row of the dataset."""
    segments = (
        F.concat(F.lit(f"{name}="), F.col(column).cast("string"))
        for name, column in folder_columns(dataset).items()
    )
    return F.concat_ws("/", F.lit(dataset.name), *segments)


def history_folder() -> Column:
    """Build the history partition path from the `dataset`, `base` and `file_year` columns."""
    return F.coalesce(
        *(F.when(F.col("dataset") == d.name, partition_folder(d)) for d in HISTORY)
    )


def filter_readable_lines(scan_df: DataFrame) -> DataFrame:
    """Return the scanned lines that parsed as complete JSON objects."""
    return scan_df.filter(F.col("record").isNotNull())


def select_declared_columns(
    scan_df: DataFrame, dataset: Dataset, *extra_cols: Column
) -> DataFrame:
    """Select the partition columns and declared fields from successfully parsed lines.

    `extra_cols` may reference columns of `scan_df` and any arrival metadata stored in the record.
    """

    def parse_field(name: str) -> Column:
        text = F.col(name)
        if dataset is STATIONS and BASES.types.get(name) == "double":
            return F.when(
                matches(text, NUMBER_PATTERN + r"(?:[eE][+-]?[0-9]+)?"),
                text.try_cast("double"),
            )
        return text

    field_names = dataset.fields + _ARRIVAL_FIELDS
    records_df = filter_readable_lines(scan_df).select(
        "*", extract_fields(F.col("record"), field_names)
    )
    fields = (parse_field(name).alias(name) for name in dataset.fields)
    return records_df.select(*folder_columns(dataset).values(), *fields, *extra_cols)


def unreadable_lines(scan_df: DataFrame) -> DataFrame:
    """Return the scanned lines that failed to parse, ignoring blank lines and comments."""
    line = F.col("line")
    is_malformed = (
        has_content(line) & ~matches(line, _COMMENT) & F.col("record").isNull()
    )
    return scan_df.filter(is_malformed).select("file_path", "line")


def _json_value(text: Column) -> Column:
    """Cast to a variant that serializes plain numbers as JSON numbers and the rest as strings."""
    as_number = text.try_cast("decimal(36,18)").cast("variant")
    return (
        F.when(
            matches(text, _SHORT_WHOLE_NUMBER), text.try_cast("bigint").cast("variant")
        )
        .when(matches(text, _SHORT_PLAIN_NUMBER), as_number)
        .otherwise(text.cast("variant"))
    )


def _get_year_filter(read_filter: ReadFilter) -> list[int] | None:
    """Return the selected years, or None if they exclude too little to be worth pruning."""
    years = set(read_filter.years or ())
    is_full_range = years >= set(range(FIRST_YEAR, max(years, default=FIRST_YEAR)))
    return None if is_full_range else sorted(years)


def _prepare_records(
    dataset: Dataset, rows: DataFrame, sort_cols: Sequence[str]
) -> DataFrame:
    """Rename partition columns, sort rows into write order and flatten the arrival struct."""
    return (
        rows.withColumnsRenamed(
            {c: name for name, c in folder_columns(dataset).items()}
        )
        .sortWithinPartitions(*dataset.folders, *sort_cols, ARRIVAL)
        .select("*", f"{ARRIVAL}.*")
        .drop(ARRIVAL)
    )


def _get_numeric_text_columns(dataset: Dataset, rows: DataFrame) -> list[str]:
    """Return the names of the string columns that hold numeric measures."""
    numeric_cols = {
        name for name in dataset.table.measures if dataset.table.types[name] != "string"
    }
    return [
        name
        for name, data_type in rows.dtypes
        if data_type == "string" and name in numeric_cols
    ]


def _to_json_lines(dataset: Dataset, records_df: DataFrame) -> DataFrame:
    """Serialize each record to a JSON `line`. As in `_json_value`, plain numbers are unquoted."""
    measures = _get_numeric_text_columns(dataset, records_df)
    fields = records_df.drop(*dataset.folders).columns

    def serialize_fields(*names: str) -> Column:
        json_text = F.to_json(F.struct(*names), _JSON_OPTIONS)
        has_non_null = reduce(or_, map(F.isnotnull, names))
        return F.when(has_non_null, F.regexp_extract(json_text, r"(?s)\A.(.*).\z", 1))

    def serialize_measure(name: str) -> Column:
        is_plain_number = matches(F.col(name), _SHORT_PLAIN_NUMBER)
        return F.when(is_plain_number, F.concat(F.lit(f'"{name}":'), name)).otherwise(
            serialize_fields(name)
        )

    fragments = []
    for is_measure, names in groupby(fields, measures.__contains__):
        fragments += (
            map(serialize_measure, names) if is_measure else [serialize_fields(*names)]
        )
    line = F.concat(F.lit("{"), F.concat_ws(",", *fragments), F.lit("}"))
    return records_df.select(*dataset.folders, line.alias("line"))


class Lake:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self.control = Warehouse(spark, f"{self.root.path}/CONTROL")

    def files(self, datasets: Sequence[Dataset]) -> DataFrame:
        """List each file's `file_path`, `modified_at` and stored `n_bytes` without opening it."""
        if base_paths := self._many_folders(datasets):
            return ArrowFileStore.under(self.root).files(self.spark, base_paths)
        return self._load(
            "binaryFile", [dataset.name for dataset in datasets], "*"
        ).drop("line")

    def text(
        self,
        datasets: Sequence[Dataset],
        read_filter: ReadFilter = ReadFilter(),
        path_transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read each `line` of the current data files, with its `file_path` and `modified_at`.

        `path_transform` filters rows or adds columns based on `file_path`. When reading through
        `ArrowFileStore`, it is applied to the file listing rather than to every line.
        """
        if base_paths := self._many_folders(datasets, read_filter):
            store = ArrowFileStore.under(self.root)
            years = _get_year_filter(read_filter)
            files_df = store.files(
                self.spark, base_paths, years and {f"year={year}" for year in years}
            )
            data_files_df = files_df.filter(
                F.col("file_path").endswith(paths.DATA_SUFFIX)
            )
            lines_df = store.lines(path_transform(data_files_df))
        else:
            directories = [
                directory
                for d in datasets
                for directory in self._folders(d, read_filter)
            ]
            lines_df = path_transform(
                self._load("text", directories, f"*{paths.DATA_SUFFIX}")
            ).drop("n_bytes")
        if FORECASTS in datasets and (superseded_dirs := self._superseded(read_filter)):
            return lines_df.filter(
                ~paths.parent_folder(F.col("file_path")).isin(superseded_dirs)
            )
        return lines_df

    def sources(self) -> DataFrame:
        """Read `file_path`, `modified_at` and `body` of the source XML stored with forecasts."""
        files_df = self._load(
            "text", [FORECASTS.name], f"*{paths.SOURCE_SUFFIX}", wholetext=True
        )
        return files_df.select("file_path", "modified_at", F.col("line").alias("body"))

    def scan(
        self, dataset: Dataset, read_filter: ReadFilter = ReadFilter()
    ) -> DataFrame:
        """Read a dataset's lines with partition values and a parsed `record`, null if malformed."""
        path = F.col("file_path")
        partition_pattern = "".join(f"{name}=[^/]*/" for name in dataset.folders)
        partition_values = {
            column: (
                paths.file_year(path)
                if name == "year"
                else paths.extract_partition_value(path, name)
            )
            for name, column in folder_columns(dataset).items()
        }

        def parse_and_filter_partitions(rows: DataFrame) -> DataFrame:
            valid_paths_df = rows.filter(
                matches(path, f"{dataset.name}/{partition_pattern}[^/]*")
            )
            return valid_paths_df.withColumns(partition_values).filter(
                read_filter.condition()
            )

        return (
            self.text([dataset], read_filter, parse_and_filter_partitions)
            .withColumn("line_no", F.monotonically_increasing_id())
            .withColumn("record", with_pushdown_barrier(parse_object(F.col("line"))))
        )

    def read(
        self, dataset: Dataset, read_filter: ReadFilter = ReadFilter()
    ) -> DataFrame:
        """Read a dataset with its declared schema, without cleaning or validation."""
        return select_declared_columns(self.scan(dataset, read_filter), dataset)

    def lines(
        self, dataset: Dataset, read_filter: ReadFilter = ReadFilter()
    ) -> DataFrame:
        """Like `read`, but include the per-line arrival metadata that loads require.

        Lines without stored arrival metadata fall back to the file's modification time and the
        line's position. Gzip is not splittable, so positions increase monotonically within a file.
        """
        source_id = F.col("source_id").try_cast("bigint")
        stored_arrival = arrival(
            F.col("landed_at").try_cast("timestamp"),
            source_id,
            F.col("position").try_cast("bigint"),
        )
        inferred_arrival = arrival(
            F.col("modified_at"), F.xxhash64("file_path"), F.col("line_no")
        )
        arrival_col = F.when(source_id.isNotNull(), stored_arrival).otherwise(
            inferred_arrival
        )
        return select_declared_columns(
            self.scan(dataset, read_filter), dataset, arrival_col.alias(ARRIVAL)
        )

    def write(
        self, dataset: Dataset, rows: DataFrame, sort_cols: Sequence[str] = ()
    ) -> None:
        """Write rows with their arrival metadata, overwriting only the partitions in `rows`.

        Each task writes one file per directory, so callers should repartition `rows` by the
        partition columns.
        """
        if dataset in HISTORY:
            rows = self._write_in_tasks(dataset, rows, sort_cols)
        if rows is not None:
            (
                _prepare_records(dataset, rows, sort_cols)
                .withColumns(
                    {
                        n: _json_value(F.col(n))
                        for n in _get_numeric_text_columns(dataset, rows)
                    }
                )
                .write.options(partitionOverwriteMode="dynamic", **_JSON_OPTIONS)
                .partitionBy(*dataset.folders)
                .json(
                    (self.root / dataset.name).path,
                    mode="overwrite",
                    compression="gzip",
                )
            )

    def _write_in_tasks(
        self, dataset: Dataset, rows: DataFrame, sort_cols: Sequence[str]
    ) -> DataFrame | None:
        """Write through `ArrowFileStore`. Return any rows left for Spark's writer, or None."""
        self.root.make_folder()
        if not (store := ArrowFileStore.under(self.root)):
            return rows
        lines_df = _to_json_lines(dataset, _prepare_records(dataset, rows, sort_cols))
        skipped_df = store.write(lines_df, dataset.name, dataset.folders)
        if skipped_df.isEmpty():
            return None
        partition_cols = folder_columns(dataset)
        join_conditions = [
            F.coalesce(rows[column].cast("string"), F.lit("")) == skipped_df[name]
            for name, column in partition_cols.items()
        ]
        return rows.join(skipped_df, join_conditions, "left_semi").repartition(
            *partition_cols.values()
        )

    def _many_folders(
        self, datasets: Sequence[Dataset], read_filter: ReadFilter = ReadFilter()
    ) -> list[str]:
        """Return top-level paths for distributed listing, or an empty list to defer to Spark."""
        if not (store := ArrowFileStore.under(self.root)):
            return []
        base_paths = []
        for dataset in datasets:
            if dataset is FORECASTS and read_filter.cutoff:
                base_paths += self._issue_folders(read_filter)
            else:
                base_paths += (
                    f"{dataset.name}/{name}" for name in store.names(dataset.name)
                )
        return base_paths if len(base_paths) > _FOLDER_COUNT_THRESHOLD else []

    def _issue_folders(self, read_filter: ReadFilter) -> list[str]:
        """List the forecast issue directories at or after the cutoff.

        Forecasts are issued once or twice a day, so the list stays small.
        """
        lower_bound = f"elaborado={read_filter.cutoff or ''}"
        names = (self.root / FORECASTS.name).names()
        return [
            f"{FORECASTS.name}/{name}" for name in names if unquote(name) >= lower_bound
        ]

    def _folders(self, dataset: Dataset, read_filter: ReadFilter) -> list[str]:
        """Return glob patterns for the directories that may contain lines matching the filter."""
        if dataset is FORECASTS and read_filter.cutoff:
            return [
                re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)
                for path in self._issue_folders(read_filter)
            ]
        if not (years := _get_year_filter(read_filter)):
            return [dataset.name]
        return [f"{dataset.name}/base=*/year={{{','.join(map(str, years))}}}"]

    def _superseded(self, read_filter: ReadFilter) -> list[str]:
        """List forecast directories with a newer duplicate: at most one per issue and province."""
        issue_dirs = self._issue_folders(read_filter)
        issue_counts = Counter(map(unquote, issue_dirs))
        if not (
            duplicate_dirs := [
                path for path in issue_dirs if issue_counts[unquote(path)] > 1
            ]
        ):
            return []
        files_df = self._load("binaryFile", duplicate_dirs, f"*{paths.DATA_SUFFIX}")
        mtimes_df = files_df.groupBy(paths.parent_folder(F.col("file_path"))).agg(
            F.max("modified_at")
        )
        dirs_by_mtime = [
            path
            for path, _ in sorted(mtimes_df.collect(), key=lambda r: (r[1], len(r[0])))
        ]
        latest_dirs = {unquote(path): path for path in dirs_by_mtime}
        return sorted(set(dirs_by_mtime) - set(latest_dirs.values()))

    def _load(
        self, source: str, directories: list[str], file_glob: str, **options: bool
    ) -> DataFrame:
        input_dirs = [
            name for name in directories if "/" in name or (self.root / name).exists()
        ]
        if not input_dirs:
            return empty_dataframe(self.spark, _FILE_LINES_SCHEMA)
        options |= {"recursiveFileLookup": True, "pathGlobFilter": file_glob}
        try:
            input_paths = [f"{self.root.path}/{name}" for name in input_dirs]
            files_df = self.spark.read.load(input_paths, source, **options)
        except IllegalArgumentException:
            # Hadoop globbing fails on names that contain a colon. Fall back to a full listing.
            dataset_dirs = sorted({name.partition("/")[0] for name in input_dirs})
            if dataset_dirs == input_dirs:
                raise
            return self._load(source, dataset_dirs, file_glob, **options)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND" and len(input_dirs) == 1:
                return empty_dataframe(self.spark, _FILE_LINES_SCHEMA)
            raise
        root_depth = urlsplit(self.root.uri).path.rstrip("/").count("/")
        root_pattern = rf"\A[^:]*+:(?://[^/]*+)?+(?:/[^/]++){{{root_depth}}}/"
        return files_df.select(
            paths.percent_decode(
                F.regexp_replace("_metadata.file_path", root_pattern, "")
            ).alias("file_path"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.col("_metadata.file_size").alias("n_bytes"),
            (F.col("value") if source == "text" else F.lit(None)).alias("line"),
        )
