"""Extract file metadata from paths relative to the raw lake's root."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteolake.functions.rows import first_matching_condition
from meteolake.functions.text import first_group

DATA_SUFFIX, SOURCE_SUFFIX = ".json.gz", ".xml.gz"
_SUFFIX_BY_KIND = {"data": DATA_SUFFIX, "marker": ".txt.gz", "source": SOURCE_SUFFIX}

# The directory name Spark uses for an empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def percent_decode(text: Column) -> Column:
    """Decode `%XX` escapes, leaving plus signs unchanged."""
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(text.contains("%"), decoded), text)


def extract_dataset(path: Column) -> Column:
    return F.substring_index(path, "/", 1)


def parent_folder(path: Column) -> Column:
    return F.regexp_replace(path, r"/[^/]*\z", "").alias("folder")


def file_kind(path: Column) -> Column:
    """Classify a file as `data`, `marker` (an empty year), `source` (forecast XML) or `other`."""
    matched_kind = first_matching_condition(
        {kind: path.endswith(suffix) for kind, suffix in _SUFFIX_BY_KIND.items()}
    )
    return F.coalesce(matched_kind, F.lit("other"))


def extract_partition_value(path: Column, name: str) -> Column:
    """Return the value of the `name=value` partition as a string, or null if it is absent.

    Spark escapes characters such as colons in the partition directories of its `part-` files.
    Other tools don't.
    """
    value = first_group(path, rf"/\Q{name}\E=([^/]*)/")
    unescaped = F.when(value == HIVE_DEFAULT_PARTITION, "").otherwise(
        percent_decode(value)
    )
    return F.when(path.contains("/part-"), unescaped).otherwise(value)


def file_year(path: Column) -> Column:
    """Extract the year from the path of a history file or marker."""
    return first_group(path, r"/year=([0-9]{4})").try_cast("int")
