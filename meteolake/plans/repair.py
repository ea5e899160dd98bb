"""Recover forecasts that would otherwise be lost to malformed documents or faulty uploads."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions import paths
from meteolake.functions.text import first_group
from meteolake.operators import curate
from meteolake.operators.merge import PRECEDENCE, oldest
from meteolake.plans.refresh import refresh_forecast_rollups
from meteolake.runtime import cached, checkpoint, checkpoint_to_parquet
from meteolake.schemas import ARRIVAL, FORECASTS, PREDICCION
from meteolake.sources import bulletins, uploads
from meteolake.sources.captures import FORECAST_DOCS
from meteolake.sources.lake import Lake, select_declared_columns
from meteolake.sources.warehouse import Warehouse

# `prediccion` with provenance columns. Jobs that use only the base schema can still read it.
FORECASTS_WITH_PROVENANCE = replace(
    PREDICCION, types={**PREDICCION.types, **PREDICCION.provenance}, provenance={}
)

_SOURCE_PATH_PATTERN = (
    r"\APREDICCION/elaborado=[^/]*/provincia=[^/]*/([^/]*)\.xml\.gz\z"
)
_RESTORED_SUFFIX = f".restored{paths.DATA_SUFFIX}"


def _extract_days_with_provenance(
    capture_name: str, parsed: DataFrame, salvage: bool
) -> DataFrame:
    days = bulletins.extract_forecast_days(bulletins.usable_documents(parsed))
    days = days.withColumn("origin", F.lit("intact"))
    if salvage:
        origin = F.when(F.col("complete"), "repaired").otherwise("cut")
        salvaged = bulletins.salvage_forecast_days(parsed).withColumn("origin", origin)
        days = days.unionByName(salvaged.drop("complete"))
    origin_rank = F.array_position(
        F.lit(["intact", "repaired", "cut"]), F.col("origin")
    )
    precedence = F.struct(
        origin_rank, f"{ARRIVAL}.landed_at", "doc_id", F.lit(capture_name), "day_pos"
    )
    return days.withColumns({PRECEDENCE: precedence, "capture": F.lit(capture_name)})


def load_documents(
    warehouse: Warehouse,
    docs_by_capture: Mapping[str, DataFrame],
    salvage: bool = False,
) -> None:
    """Insert new forecasts from named tables of XML documents and refresh their rollup.

    With `salvage`, also recover rows from malformed documents. Existing rows are never updated.
    New rows are deduplicated by origin (`intact`, then `repaired`, then `cut`) and then by earliest
    arrival. Documents with no forecast days and rows with an invalid key are quarantined.
    """
    parsed = {
        name: checkpoint_to_parquet(bulletins.parse_documents(df))
        for name, df in docs_by_capture.items()
    }
    day_dfs = (
        _extract_days_with_provenance(name, documents, salvage)
        for name, documents in parsed.items()
    )
    with cached(reduce(DataFrame.unionByName, day_dfs)) as days:
        for name, documents in parsed.items():
            rejected = documents.join(
                days.filter(F.col("capture") == name), "doc_id", "left_anti"
            )
            warehouse.quarantine(name, bulletins.document_rejects(rejected))
        deduplicated = oldest(curate.filter_valid_forecasts(days), PREDICCION.key)
        measures = {
            m: curate.decode(PREDICCION, m, F.col(m)) for m in PREDICCION.measures
        }
        warehouse.load(
            FORECASTS_WITH_PROVENANCE,
            lambda table: table.insert_new(
                deduplicated.withColumns(measures), known_unique=True
            ),
            curate.get_rejected_forecasts(days.drop(PRECEDENCE)),
        )
    refresh_forecast_rollups(warehouse)


@dataclass(frozen=True)
class RestoreReport:
    """Restored record counts (`folders`) and unrecoverable sources with reasons (`useless`)."""

    folders: DataFrame
    useless: DataFrame


def read_with_restored(lake: Lake) -> DataFrame:
    """Read the lake's forecast records, flagging those `restored` from their XML source."""
    is_restored = F.col("file_path").endswith(_RESTORED_SUFFIX).alias("restored")
    return select_declared_columns(lake.scan(FORECASTS), FORECASTS, is_restored)


def restore_from_sources(lake: Lake) -> RestoreReport:
    """Restore forecasts from each XML source whose municipality has no records in its partition.

    Each source is written to its own file, in the current folder if the partition has several. No
    other file is modified, so an interrupted or repeated repair does not create duplicates.
    """
    path = F.col("file_path")
    partition_cols = list(FORECASTS.folders)
    partition_values = {
        name: paths.extract_partition_value(path, name) for name in partition_cols
    }
    sources = lake.sources().withColumns(
        partition_values | {"municipio": first_group(path, _SOURCE_PATH_PATTERN)}
    )
    # A file in a Spark-written folder needs the `part-` prefix, which marks its path as escaped.
    path_prefix = F.regexp_extract(path, r"\A.*/(part-)?", 0).alias("beside")
    existing = select_declared_columns(lake.scan(FORECASTS), FORECASTS, path_prefix)
    existing = checkpoint(
        existing.select(*partition_cols, "municipio", "beside").distinct()
    )
    missing = (
        sources.filter(F.col("municipio").isNotNull())
        .join(existing, [*partition_cols, "municipio"], "left_anti")
        .join(
            existing.groupBy(*partition_cols).agg(F.max("beside").alias("current")),
            partition_cols,
            "left",
        )
        .withColumns(
            {
                FORECAST_DOCS.id: F.xxhash64(path),
                FORECAST_DOCS.time: F.col("modified_at"),
            }
        )
        .withColumn("beside", F.coalesce("current", path_prefix))
    )
    parsed = checkpoint(bulletins.parse_documents(missing).drop("body"))
    documents = bulletins.usable_documents(parsed)
    json_line = F.to_json(
        F.struct(*FORECASTS.fields), {"ignoreNullFields": "true"}
    ).alias("line")
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("fecha", "day_pos", json_line))
    )["line"]
    days_by_doc = bulletins.extract_forecast_days(documents).groupBy(FORECAST_DOCS.id)
    files = documents.join(
        days_by_doc.agg(F.array_join(sorted_lines, "\n").alias("body")),
        FORECAST_DOCS.id,
    )
    target_path = F.concat("beside", "municipio", F.lit(_RESTORED_SUFFIX))
    uploads.upload(files.withColumn("file_path", target_path), lake)
    restored_counts = documents.groupBy(paths.parent_folder(target_path)).agg(
        F.sum(F.size("days"))
    )
    unrecoverable = parsed.filter(F.col("reason").isNotNull()).select(
        "file_path", "reason"
    )
    return RestoreReport(restored_counts.toDF("folder", "n_records"), unrecoverable)
