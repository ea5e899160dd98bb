"""Streaming ingestion of forecast records and XML documents."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import date
from functools import partial
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meteolake.functions.dates import issue_date, utc_day, utc_midnight
from meteolake.operators import curate
from meteolake.operators.incremental import issued_after, get_latest_issue_date
from meteolake.plans.refresh import (
    is_published,
    publish_views,
    refresh_forecast_rollups,
)
from meteolake.runtime import cached, run_concurrently
from meteolake.schemas import ARRIVAL, FORECASTS, LOOKBACK_DAYS, PREDICCION
from meteolake.sources import bulletins
from meteolake.sources.captures import FORECAST_DOCS, FORECAST_RECORDS
from meteolake.sources.table import Table
from meteolake.sources.warehouse import Warehouse

BATCH_LINES = 500_000_000

# Commit metadata key in `prediccion` for the latest issue date per landing day, as ISO strings.
_HIGH_WATER_MARKS_KEY = "newest_issue_by_landing_day"


def _landing_day() -> Column:
    return utc_day(F.col(f"{ARRIVAL}.landed_at"))


def _read_high_water_marks(table: Table) -> Mapping[str, str]:
    snapshot = table.snapshot()
    if _HIGH_WATER_MARKS_KEY in snapshot.notes:
        return snapshot.notes[_HIGH_WATER_MARKS_KEY]
    latest_issue_date = get_latest_issue_date(table.read(at=snapshot))
    return {str(date.min): str(latest_issue_date)} if latest_issue_date else {}


def append_recent_forecasts(
    warehouse: Warehouse, lines: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> None:
    """Append a batch's new forecasts and quarantine late-arriving records.

    Lateness is measured against the latest issue date from earlier landing days. A Spark watermark
    would advance per batch instead, making the result depend on how many days a batch contains.
    """
    table = warehouse.table(PREDICCION)
    high_water_marks = dict(_read_high_water_marks(table))
    by_day = curate.filter_valid_forecasts(lines).groupBy(_landing_day())
    latest_by_day = dict(by_day.agg(issue_date(F.max("elaborado"))).collect())
    for day, issued in latest_by_day.items():
        high_water_marks[str(day)] = max(
            high_water_marks.get(str(day), ""), str(issued)
        )

    def get_latest_issue_before(day: date) -> str | None:
        return max(
            (
                issued
                for landed, issued in high_water_marks.items()
                if landed < str(day)
            ),
            default=None,
        )

    pairs = (
        F.lit(value)
        for day in latest_by_day
        for value in (day, get_latest_issue_before(day))
    )
    latest_issue_date = F.create_map(*pairs).cast("map<date,date>")[_landing_day()]
    is_on_time = issued_after(
        F.col("elaborado"), F.date_sub(latest_issue_date, lookback_days)
    )
    rows = curate.curate_forecasts(lines.filter(is_on_time))
    rejects = curate.get_rejected_forecasts(lines, too_late=~is_on_time)
    insert = partial(
        Table.insert_new,
        batch=rows,
        known_unique=True,
        notes={_HIGH_WATER_MARKS_KEY: high_water_marks},
    )
    warehouse.load(PREDICCION, insert, rejects)


def _batch_by_landing_day(lines: DataFrame, batch_lines: int) -> Iterator[DataFrame]:
    """Yield batches of about `batch_lines` records in landing order, never splitting a day."""
    starts, n_lines = [], batch_lines
    for day, count in sorted(lines.groupBy(_landing_day()).count().collect()):
        if n_lines >= batch_lines:
            starts, n_lines = [*starts, utc_midnight(day)], 0
        n_lines += count
    landed_at = F.col(f"{ARRIVAL}.landed_at")
    for start, end in zip_longest(starts, starts[1:]):
        yield lines.filter(
            (landed_at >= start) & (landed_at < end if end else F.lit(True))
        )


def stream_forecasts(
    stream: DataFrame,
    warehouse: Warehouse,
    lookback_days: int = LOOKBACK_DAYS,
    batch_lines: int = BATCH_LINES,
) -> DataStreamWriter:
    """Append deduplicated forecasts from captured records that arrive in landing-day order.

    A micro-batch must contain whole days, so read the inbox without a byte limit. A backlog is
    split here instead, and written in chunks of about `batch_lines` records.
    """

    def process_batch(lines: DataFrame, _batch_id: int) -> None:
        for chunk in _batch_by_landing_day(lines, batch_lines):
            append_recent_forecasts(warehouse, chunk, lookback_days)

    return FORECAST_RECORDS.as_lines(stream).writeStream.foreachBatch(process_batch)


def merge_forecast_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Merge a batch into `prediccion`, keeping the oldest row per key, and refresh its rollup."""
    rows = curate.curate_forecasts(lines)
    rejects = curate.get_rejected_forecasts(lines)
    warehouse.load(PREDICCION, lambda table: table.merge(rows, "oldest"), rejects)
    refresh_forecast_rollups(warehouse)


def stream_municipality_forecast(
    stream: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Update `mun_prediccion` from captured records, however late or out of order they arrive."""
    return FORECAST_RECORDS.as_lines(stream).writeStream.foreachBatch(
        lambda lines, _batch_id: merge_forecast_lines(warehouse, lines)
    )


def stream_forecast_documents(
    stream: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Update the published forecasts from fetched XML, quarantining invalid documents.

    Once a batch completes, its rows are visible in `prov_prediccion` and the other published views.
    """
    if not is_published(warehouse):
        publish_views(warehouse)

    def process_batch(docs: DataFrame, _batch_id: int) -> None:
        with cached(bulletins.parse_documents(docs).drop("body")) as parsed:
            forecast_days = bulletins.extract_forecast_days(
                bulletins.usable_documents(parsed)
            )
            lines = forecast_days.select(*FORECASTS.folders, *FORECASTS.fields, ARRIVAL)
            rejects = bulletins.document_rejects(parsed)
            run_concurrently(
                warehouse.spark,
                lambda: merge_forecast_lines(warehouse, lines),
                lambda: warehouse.quarantine(FORECAST_DOCS.name, rejects),
            )

    return stream.writeStream.foreachBatch(process_batch)
