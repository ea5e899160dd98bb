"""Import and export of CSV files with headers, for exchange with other systems."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.sources.filesystem import Location

# Cap the file size, since quoted line breaks make CSV files unsplittable.
_ROWS_PER_FILE = 1_000_000

# Spark reads a quoted empty string as null unless `nullValue` is a sentinel absent from the data.
_SENTINEL_CHAR = "\uffff"


def export_csv(df: DataFrame, path: str, delimiter: str = ",") -> None:
    """Write `df` as CSV to a new directory. Nulls are empty fields and empty strings are `""`."""
    df.write.option("maxRecordsPerFile", _ROWS_PER_FILE).csv(
        path,
        sep=delimiter,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def load_csv(
    spark: SparkSession, path: str, types: Mapping[str, str], delimiter: str = ","
) -> DataFrame:
    """Read CSV files with a common header and cast their columns to `types`, matching by name.

    Columns missing from the header are null. Missing files, columns not in `types`, mismatched
    headers, rows with the wrong field count and values that cannot be cast all raise errors.
    """
    if not any(name[0] not in "._" for name in Location(spark, path).names()):
        raise FileNotFoundError(f"no CSV files at {path}")
    raw_df = spark.read.csv(
        path,
        sep=delimiter,
        header=True,
        escape='"',
        multiLine=True,
        nullValue=_SENTINEL_CHAR,
        enforceSchema=False,
        mode="FAILFAST",
    )
    if unexpected_cols := sorted(set(raw_df.columns) - set(types)):
        raise ValueError(f"{path} has columns that the table lacks: {unexpected_cols}")

    def cast_column(name: str, dtype: str) -> Column:
        if name not in raw_df.columns:
            return F.lit(None).cast(dtype)
        raw_value = F.col(name)
        cast_value = F.col(name).try_cast(dtype)
        error = F.raise_error(F.concat(F.lit(f"{name} is no {dtype}: "), raw_value))
        return F.when(cast_value.isNull() & (raw_value != ""), error).otherwise(
            cast_value
        )

    return raw_df.select(
        *(cast_column(name, dtype).alias(name) for name, dtype in types.items())
    )
