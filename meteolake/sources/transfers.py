"""Parse and validate CSV files of daily corrections, captured as one row per file.

Each file has its own delimiter and column order, which the CSV reader cannot vary within a scan.
Parsing with column expressions loads any number of files in a single job.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions.dates import parse_day
from meteolake.functions.numbers import number, whole_number
from meteolake.functions.rows import with_pushdown_barrier, first_matching_condition
from meteolake.functions.text import has_content
from meteolake.operators.merge import newest
from meteolake.runtime import repartition_for_parsing
from meteolake.schemas import ARRIVAL, DIAS
from meteolake.sources.captures import TRANSFER_FILES

TRANSFERRED_DAYS = replace(
    DIAS,
    name="transferred_days",
    types={**DIAS.types, "file_id": "bigint"},
    keeps_arrival=False,
)

# Regex templates in which `%1$s` is the placeholder for the file's delimiter.
_SEPARATOR = r"\Q%1$s\E"
_FIELD = rf'(?:"(?:[^"]++|"")*+")?+(?:(?!{_SEPARATOR}|\r?\n).)*+'
_RECORD = rf"(?s)(?!\r?\n|\z){_FIELD}(?:{_SEPARATOR}{_FIELD})*+"
_NEXT_FIELD = rf"(?s){_SEPARATOR}({_FIELD})"


def _split_fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields, converting empty fields to null."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        is_quoted = field.startswith('"') & field.endswith('"')
        return F.when(
            ~field.isin("", '""'), F.when(is_quoted, unescaped).otherwise(field)
        )

    pattern = F.format_string(_NEXT_FIELD, "sep")
    return F.transform(
        F.regexp_extract_all(F.concat("sep", record), pattern, 1), unquote
    )


def _parse_column(name: str) -> Column:
    raw_value = F.get("fields", F.array_position("header", name).cast("int") - 1)
    parser = {"date": parse_day, "int": whole_number, "double": number}.get(
        DIAS.types[name]
    )
    return parser(raw_value) if parser else raw_value


def parse_transfer_files(files: DataFrame) -> DataFrame:
    """Parse files into typed rows, with the first header or row validation error in `fault`.

    A file without data rows produces one placeholder row whose `is_row` is false.
    """
    header = F.col("header")
    records = F.col("records")
    raw_records = F.regexp_extract_all("body", F.format_string(_RECORD, "sep"), 0)
    header_error = first_matching_condition(
        {
            "blank_file": ~has_content(F.col("body")),
            "missing_key_column": F.size(F.array_except(F.lit(list(DIAS.key)), header))
            > 0,
            "repeated_column": F.size(F.array_distinct(header)) < F.size(header),
            "unknown_column": F.size(F.array_except(header, F.lit(list(DIAS.columns))))
            > 0,
        }
    )
    n_parsed = sum(F.col(name).isNotNull().cast("int") for name in DIAS.columns)
    row_error = first_matching_condition(
        {
            "wrong_field_count": F.size("fields") != F.size(header),
            "no_station": F.col("base").isNull(),
            "bad_date": F.col("fecha").isNull(),
            "bad_number": n_parsed < F.size(F.array_compact("fields")),
        }
    )
    is_row = F.col("fields").isNotNull()
    return (
        repartition_for_parsing(files)
        .withColumn("records", with_pushdown_barrier(raw_records))
        .withColumn("header", _split_fields(F.get(records, 0)))
        .withColumn("header_fault", header_error)
        .withColumn(
            "record", F.explode_outer(F.filter(records, lambda _, index: index > 0))
        )
        .withColumn("fields", with_pushdown_barrier(_split_fields(F.col("record"))))
        .withColumns({name: _parse_column(name) for name in DIAS.columns})
        .select(
            *TRANSFERRED_DAYS.columns,
            TRANSFER_FILES.arrival(),
            is_row.alias("is_row"),
            F.coalesce("header_fault", F.when(is_row, row_error)).alias("fault"),
        )
    )


def get_rejected_files(rows: DataFrame) -> DataFrame:
    """Return the files that failed validation, each with one rejection `reason`."""
    duplicate_key_error = F.when(F.count("*") > 1, "repeated_key")
    return (
        rows.groupBy("file_id", ARRIVAL, *DIAS.key)
        .agg(F.coalesce(F.min("fault"), duplicate_key_error).alias("reason"))
        .filter(F.col("reason").isNotNull())
        .groupBy("file_id", ARRIVAL)
        .agg(F.min("reason").alias("reason"))
    )


def get_accepted_rows(rows: DataFrame, rejected_files: DataFrame) -> DataFrame:
    """Return the row from the latest accepted file for each station and day."""
    accepted = rows.filter("is_row").join(
        rejected_files.select("file_id"), "file_id", "left_anti"
    )
    return newest(accepted, DIAS.key).select(*TRANSFERRED_DAYS.columns)
