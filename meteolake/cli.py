"""Run the jobs from a shell or a scheduler: `python -m meteolake <command> --help`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_type_hints
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake import schemas
from meteolake.operators import coverage, quality
from meteolake.plans import collect, publish, refresh, update
from meteolake.queries.quality import check_constraints
from meteolake.queries.registry import all_queries
from meteolake.runtime import build_session
from meteolake.schemas import DAILY, FORECASTS, HISTORY, MONTHLY, RAW_DATASETS
from meteolake.sources import captures, catalog, uploads
from meteolake.sources.captures import Captures
from meteolake.sources.csv import export_csv
from meteolake.sources.jdbc import Database
from meteolake.sources.lake import Lake
from meteolake.sources.warehouse import Warehouse
from meteolake.streaming import forecasts, health, history
from meteolake.streaming.inbox import BATCH_BYTES, run_available_now, read_inbox

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

_DATASET_FLAGS = {"--daily": DAILY, "--monthly": MONTHLY, "--forecasts": FORECASTS}
_PARSERS = {date: date.fromisoformat, int: int}
_SINGLE_STREAMS = {
    "forecasts": (captures.FORECAST_RECORDS, forecasts.stream_forecasts),
    "municipality-forecast": (
        captures.FORECAST_RECORDS,
        forecasts.stream_municipality_forecast,
    ),
    "documents": (captures.FORECAST_DOCS, forecasts.stream_forecast_documents),
    "health": (captures.API_RESPONSES, health.stream_collection_health),
}


def _build_update_options(args: Arguments) -> update.UpdateOptions:
    return update.UpdateOptions(
        args.first_year, args.lookback_days, args.full_reload, args.strict
    )


def _write_or_show(rows: DataFrame, args: Arguments) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=False)


def _collect(spark: SparkSession, args: Arguments) -> None:
    """Land captured responses and documents in the raw lake."""
    source = Captures(spark, args.captures)
    lake = Lake(spark, args.lake)
    update.run_collection(
        source, lake, args.datasets, args.as_of if args.resume else None
    )


def _update(spark: SparkSession, args: Arguments) -> None:
    """Load what may have changed into the warehouse and refresh its rollups."""
    source = Lake(spark, args.lake) if args.lake else Captures(spark, args.captures)
    warehouse = Warehouse(spark, args.warehouse)
    update.run_update(
        warehouse, source, args.datasets, args.as_of, _build_update_options(args)
    )


def _run(spark: SparkSession, args: Arguments) -> None:
    """Collect, then update from whatever is new."""
    stores = Lake(spark, args.lake), Warehouse(spark, args.warehouse)
    source = Captures(spark, args.captures)
    modes = {"resume": args.resume, "adopted": args.adopted}
    update.run_end_to_end(
        source, *stores, args.datasets, args.as_of, _build_update_options(args), **modes
    )


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Rebuild rollups from the curated tables."""
    update.refresh_rollups(Warehouse(spark, args.warehouse), args.datasets, full=True)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Join the small files that many merges leave, and print the folders no longer in use."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in (warehouse.table(dataset.table) for dataset in args.datasets):
        table.compact()
        for folder in table.unused_folders():
            print(folder)


def _plan(spark: SparkSession, args: Arguments) -> None:
    """Write the history requests that a fetcher should make next, as CSV."""
    stations = Warehouse(spark, args.warehouse).read(schemas.BASES)
    covered = collect.covered_years(Lake(spark, args.lake))
    missing = coverage.missing_station_years(stations, covered, args.as_of)
    daily, monthly = (
        missing.filter(F.col("dataset") == dataset.name) for dataset in HISTORY
    )
    export_csv(
        coverage.coalesce_gaps(daily, args.as_of), f"{args.requests}/{DAILY.name}"
    )
    export_csv(monthly.select("base", "file_year"), f"{args.requests}/{MONTHLY.name}")


def _catalog(spark: SparkSession, args: Arguments) -> None:
    """List the columns and types that the lake's files hold, or run SQL over those files."""
    lake = Lake(spark, args.lake)
    hidden = uploads.hidden_files(lake, RAW_DATASETS)
    n_hidden, example = hidden.agg(F.count("*"), F.min("file_path")).first()
    if n_hidden:
        log.warning(
            "%d files are never read because of their names, such as %s",
            n_hidden,
            example,
        )
    if args.sql:
        _write_or_show(catalog.query_lake(lake, args.sql), args)
    else:
        columns = catalog.discover_columns(lake.text(RAW_DATASETS))
        _write_or_show(columns.orderBy("dataset", "column_name"), args)


def _check(spark: SparkSession, args: Arguments) -> int:
    """Count constraint violations in the captured lines. Exits with 1 if a table has any."""
    checks = check_constraints(spark, args.captures)
    _write_or_show(checks, args)
    return int(not all(quality.verdicts(checks).values()))


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Process the files that landed in INBOX/<table> since the last run."""
    warehouse = Warehouse(spark, args.warehouse)

    def landed(capture: captures.Capture) -> DataFrame:
        batch_bytes = None if args.job == "forecasts" else args.batch_bytes
        return read_inbox(spark, capture, f"{args.inbox}/{capture.name}", batch_bytes)

    if args.job == "history":
        streams = {
            dataset: landed(captures.CAPTURE_BY_DATASET[dataset]) for dataset in HISTORY
        }
        run_available_now(history.stream_history(streams, warehouse), args.progress)
    else:
        capture, job = _SINGLE_STREAMS[args.job]
        run_available_now(job(landed(capture), warehouse), args.progress)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a statement over the curated tables and the five serving relations."""
    warehouse = Warehouse(spark, args.warehouse)
    for dataset in RAW_DATASETS:
        warehouse.read(dataset.table).createOrReplaceTempView(dataset.table.name)
    refresh.publish_views(warehouse, args.as_of)
    _write_or_show(spark.sql(args.statement), args)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Merge the curated tables' changes into a JDBC database, and replace its serving relations."""
    warehouse = Warehouse(spark, args.warehouse)
    database = Database(args.url)
    publish.publish_changes(warehouse, database, args.full)
    for name, rows in refresh.serving_relations(warehouse, args.as_of).items():
        database.publish(rows, name, "replace", schemas.CODE_LENGTHS)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over the captured tables."""
    query = all_queries()[args.name]
    types = get_type_hints(query)
    settings = (setting.split("=", 1) for setting in args.set)
    keywords = {name: _PARSERS.get(types[name], str)(text) for name, text in settings}
    _write_or_show(query(spark, args.captures, **keywords), args)


def _build_parser() -> argparse.ArgumentParser:
    groups = (argparse.ArgumentParser(add_help=False) for _ in range(5))
    dated, chosen, collecting, loading, printing = groups
    collecting.add_argument(
        "--resume", action="store_true", help="skip covered, closed years"
    )
    today = datetime.now(ZoneInfo(schemas.FEED_TIME_ZONE)).date()
    dated.add_argument(
        "--as-of", type=date.fromisoformat, default=today, help="default: today"
    )
    for flag, dataset in _DATASET_FLAGS.items():
        chosen.add_argument(flag, dest="datasets", action="append_const", const=dataset)
    loading.add_argument("--first-year", type=int, default=schemas.FIRST_YEAR)
    loading.add_argument("--lookback-days", type=int, default=schemas.LOOKBACK_DAYS)
    loading.add_argument(
        "--full-reload", action="store_true", help="also read closed years"
    )
    loading.add_argument(
        "--strict", action="store_true", help="stop rather than quarantine"
    )
    printing.add_argument(
        "--output", help="write Parquet to this new folder instead of printing"
    )
    printing.add_argument(
        "--rows", type=int, default=100, help="how many rows to print"
    )

    parser = argparse.ArgumentParser("meteolake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, required: str, *shared: argparse.ArgumentParser):
        own = commands.add_parser(run.__name__[1:], help=run.__doc__, parents=shared)
        own.set_defaults(run=run)
        for name in required.split():
            own.add_argument(f"--{name}", required=True)
        return own

    command(_collect, "captures lake", chosen, dated, collecting)
    source = command(
        _update, "warehouse", chosen, dated, loading
    ).add_mutually_exclusive_group(required=True)
    source.add_argument("--lake")
    source.add_argument("--captures")
    command(
        _run, "captures lake warehouse", chosen, dated, collecting, loading
    ).add_argument(
        "--adopted",
        action="store_true",
        help="another tool began the lake: ignore its file times",
    )
    command(_refresh, "warehouse", chosen)
    command(_compact, "warehouse", chosen)
    command(_plan, "lake warehouse requests", dated)
    command(_catalog, "lake", printing).add_argument(
        "--sql", help="a statement over raw_bases, raw_dia, raw_mes and raw_prediccion"
    )
    command(_check, "captures", printing)
    jobs = ["history", *_SINGLE_STREAMS]
    stream = command(_stream, "inbox warehouse progress")
    stream.add_argument("job", choices=jobs)
    stream.add_argument("--batch-bytes", type=int, default=BATCH_BYTES)
    command(_sql, "warehouse", dated, printing).add_argument("statement")
    command(_publish, "warehouse url", dated).add_argument(
        "--full",
        action="store_true",
        help="send all curated rows, not only those of new files",
    )
    query = command(_query, "captures", printing)
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument(
        "--set", action="append", default=[], help="such as as_of=2024-03-31"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "datasets" in args and not args.datasets:
        parser.error(f"choose at least one of {', '.join(_DATASET_FLAGS)}")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("meteolake").setLevel(logging.INFO)
    return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
