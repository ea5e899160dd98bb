"""Schema inference and view registration for the raw lake's data files."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions import paths
from meteolake.functions.json import lowercase_keys, parse_object
from meteolake.functions.rows import with_pushdown_barrier
from meteolake.runtime import checkpoint
from meteolake.schemas import RAW_DATASETS, Dataset
from meteolake.sources.lake import Lake

# A dataset with more keys than this is using keys as data. Its view puts the rest in a map column.
VIEW_COLUMNS = 2_000
OTHER_FIELDS = "_other_fields"

# Ordered from narrowest to widest. A column gets the widest type required by any of its values.
_TYPES = ("bigint", "double", "string")

# Distinguishes JSON numbers from strings after both are parsed as text. U+FFFF is a noncharacter.
_NUMBER_MARKER = "\uffff"


def discover_columns(lines_df: DataFrame) -> DataFrame:
    """Infer each dataset's columns, with `data_type` and `is_partition`, without sampling.

    A single non-numeric value widens a column to string. Partition columns are always strings.
    """
    value = F.col("value")
    type_rank = (
        F.when(~value.startswith(_NUMBER_MARKER), _TYPES.index("string"))
        .when(value.rlike("[.eE]"), _TYPES.index("double"))
        .when(value.isNotNull(), _TYPES.index("bigint"))
    )
    records_df = (
        lines_df.withColumn(
            "record", with_pushdown_barrier(parse_object(F.col("line"), _NUMBER_MARKER))
        )
        .filter(F.col("record").isNotNull())
        .select(
            paths.extract_dataset(F.col("file_path")).alias("dataset"),
            F.regexp_extract_all("file_path", F.lit(r"/([^/=]+)=[^/]*(?=/)"), 1).alias(
                "folders"
            ),
            "record",
        )
    )
    keys_df = (
        records_df.select("dataset", "folders", F.explode_outer("record"))
        .groupBy("dataset", "folders", "key")
        .agg(F.max(type_rank).alias("width"))
    )
    column_names = F.array_compact(F.array_append("folders", F.lower("key")))
    is_partition = F.bool_or(F.array_contains("folders", F.col("column_name")))
    widest_type = F.when(~is_partition, F.get(F.lit(list(_TYPES)), F.max("width")))
    return (
        keys_df.withColumn("column_name", F.explode(column_names))
        .groupBy("dataset", "column_name")
        .agg(
            F.coalesce(widest_type, F.lit("string")).alias("data_type"),
            is_partition.alias("is_partition"),
        )
    )


def _build_view(
    lines_df: DataFrame, columns_df: DataFrame, declared: Dataset | None
) -> DataFrame:
    """Parse a dataset's lines into its catalog columns, adding any missing declared columns."""
    declared_cols = [*declared.fields, *declared.folders] if declared else []
    sort_keys = (
        F.desc("is_partition"),
        ~F.col("column_name").isin(declared_cols),
        "column_name",
    )
    entries = columns_df.drop("dataset").orderBy(*sort_keys).take(VIEW_COLUMNS + 1)
    types = {name: ("string", name in declared.folders) for name in declared_cols}
    types |= {
        name: (dtype, is_partition)
        for name, dtype, is_partition in entries[:VIEW_COLUMNS]
    }
    path = F.col("file_path")
    record = F.col("record")
    select_exprs = []
    for name, (dtype, is_partition) in sorted(
        types.items(), key=lambda c: (c[1][1], c[0])
    ):
        raw_value = (
            paths.extract_partition_value(path, name) if is_partition else record[name]
        )
        select_exprs.append(raw_value.try_cast(dtype).alias(name))
    if len(entries) > VIEW_COLUMNS:
        select_exprs.append(
            F.map_filter(record, lambda key, _: ~key.isin(*types)).alias(OTHER_FIELDS)
        )
    return (
        lines_df.withColumn(
            "record", with_pushdown_barrier(parse_object(F.col("line")))
        )
        .filter(record.isNotNull())
        .withColumn("record", lowercase_keys(record))
        .select(*select_exprs)
    )


def register_datasets(
    lines_df: DataFrame,
    catalog_df: DataFrame,
    prefix: str = "raw_",
    declared: Sequence[Dataset] = (),
) -> list[str]:
    """Register each catalog dataset as a temp view, such as `raw_dia`, and return the view names.

    Datasets in `declared` always get a view with their declared columns, even if no file has them.
    """
    datasets = dict.fromkeys(catalog_df.agg(F.collect_set("dataset")).first()[0])
    view_names = []
    for name, dataset in (
        datasets | {dataset.name: dataset for dataset in declared}
    ).items():
        view_names.append(prefix + re.sub(r"\W", "_", name.lower(), flags=re.ASCII))
        dataset_lines_df = lines_df.filter(
            paths.extract_dataset(F.col("file_path")) == name
        )
        columns_df = catalog_df.filter(F.col("dataset") == name)
        _build_view(dataset_lines_df, columns_df, dataset).createOrReplaceTempView(
            view_names[-1]
        )
    return sorted(view_names)


def query_lake(lake: Lake, statement: str) -> DataFrame:
    """Catalog the lake's current files and run SQL on its views (`raw_bases`, `raw_dia`, etc.)."""
    lines_df = lake.text(RAW_DATASETS)
    register_datasets(
        lines_df, checkpoint(discover_columns(lines_df)), declared=RAW_DATASETS
    )
    return lake.spark.sql(statement)
