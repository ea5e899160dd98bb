"""Lookups between province names and codes.

The lookup tables have only a few dozen rows. No broadcast hint is needed because Spark broadcasts
them automatically based on their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions.text import trimmed


def lookup_name(name: Column) -> Column:
    """Normalize a name for lookup: upper case, no acute accents, first language variant only."""
    normalized = F.translate(F.upper(name), "ÁÉÍÓÚ", "AEIOU")
    return trimmed(F.substring_index(normalized, "/", 1))


def _join_lookup(
    df: DataFrame,
    join_key: Column,
    lookup: DataFrame,
    key_column: str,
    value_column: str,
    output: str,
) -> DataFrame:
    entries = lookup.select(
        F.col(key_column).alias("_key"), F.col(value_column).alias("_value")
    )
    joined_df = df.join(entries, join_key == F.col("_key"), "left")
    return joined_df.withColumn(output, F.col("_value")).drop("_key", "_value")


def resolve_province_codes(
    df: DataFrame,
    province_keys: DataFrame,
    column: str = "provincia",
    output: str = "codigo",
) -> DataFrame:
    """Add the two-digit code of the province named in `column`, or null if it is unknown."""
    name = lookup_name(F.col(column))
    return _join_lookup(df, name, province_keys, "lookup_name", "codigo", output)


def canonicalize_province_names(
    df: DataFrame,
    aliases: DataFrame,
    column: str = "provincia",
    output: str = "preferred",
) -> DataFrame:
    """Add the preferred spelling of the trimmed name. Names without an alias pass through."""
    name = trimmed(F.col(column))
    joined_df = _join_lookup(df, name, aliases, "spelling", "preferred", "_alias")
    return joined_df.withColumn(output, F.coalesce("_alias", name)).drop("_alias")


def label_provinces(
    df: DataFrame,
    provinces: DataFrame,
    column: str = "provincia",
    output: str = "nombre",
) -> DataFrame:
    """Add the display name for the province code in `column`, or null if it is unknown."""
    return _join_lookup(df, F.col(column), provinces, "codigo", "nombre", output)
