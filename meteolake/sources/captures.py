"""Parquet tables of raw feed data captured by a collector."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.dates import utc_day, utc_midnight
from meteolake.functions.rows import arrival
from meteolake.operators import curate
from meteolake.operators.incremental import ReadFilter
from meteolake.schemas import ARRIVAL, DAILY, FORECASTS, MONTHLY, STATIONS, Dataset
from meteolake.sources.provinces import ProvinceLookups
from meteolake.sources.splits import read_in_small_splits

_YEAR_COLUMNS = ("file_year", "first_year", "last_year")


@dataclass(frozen=True)
class Capture:
    """Definition of a captured table. Rows with the same ID are duplicate deliveries."""

    name: str
    id: str
    time: str
    content: tuple[str, ...]

    @property
    def schema(self) -> str:
        fields = (
            f"{name} {'int' if name in _YEAR_COLUMNS else 'string'}"
            for name in self.content
        )
        return ", ".join([f"{self.id} bigint", f"{self.time} timestamp", *fields])

    def arrival(self, position: Column | None = None) -> Column:
        return arrival(F.col(self.time), F.col(self.id), position).alias(ARRIVAL)

    def as_lines(self, rows: DataFrame) -> DataFrame:
        """Select the content columns and arrival metadata that load jobs expect."""
        return rows.select(*self.content, self.arrival())


STATION_INVENTORY = Capture(
    "station_inventory", "line_id", "landed_at", STATIONS.fields
)
DAILY_RECORDS = Capture(
    "daily_records", "line_id", "landed_at", ("base", "file_year", *DAILY.fields)
)
MONTHLY_RECORDS = Capture(
    "monthly_records", "line_id", "landed_at", ("base", "file_year", *MONTHLY.fields)
)
FORECAST_RECORDS = Capture(
    "forecast_records", "line_id", "landed_at", (*FORECASTS.folders, *FORECASTS.fields)
)
API_RESPONSES = Capture(
    "api_responses",
    "response_id",
    "fetched_at",
    ("dataset", "base", "first_year", "last_year", "url", "body"),
)
FORECAST_DOCS = Capture(
    "forecast_docs", "doc_id", "fetched_at", ("provincia", "municipio", "url", "body")
)
SELECTOR_PAGES = Capture(
    "selector_pages",
    "page_id",
    "fetched_at",
    ("kind", "fmt", "provincia", "url", "body"),
)
LAKE_FILES = Capture("lake_files", "file_id", "modified_at", ("file_path", "body"))
TRANSFER_FILES = Capture("transfer_files", "file_id", "created_at", ("sep", "body"))
DAMAGED_DOCS = replace(FORECAST_DOCS, name="damaged_docs")

CAPTURE_BY_DATASET = {
    STATIONS: STATION_INVENTORY,
    DAILY: DAILY_RECORDS,
    MONTHLY: MONTHLY_RECORDS,
    FORECASTS: FORECAST_RECORDS,
}


@dataclass(frozen=True)
class Captures:
    """Reader for captured tables, each stored as a `<name>.parquet` file or directory in `folder`.

    `start` (inclusive) and `end` (exclusive) filter rows by UTC ingestion date.
    """

    spark: SparkSession
    folder: str
    start: date | None = None
    end: date | None = None

    def before(self, day: date) -> Captures:
        return replace(self, end=day)

    def since(self, day: date) -> Captures:
        return replace(self, start=day)

    def on(self, day: date) -> Captures:
        return replace(self, start=day, end=day + timedelta(days=1))

    @property
    def lookups(self) -> ProvinceLookups:
        return ProvinceLookups(self.spark, self.folder)

    def read(self, capture: Capture) -> DataFrame:
        path = f"{self.folder}/{capture.name}.parquet"
        df = read_in_small_splits(
            self.spark, lambda s: s.read.schema(capture.schema).parquet(path)
        )
        if self.start:
            df = df.filter(F.col(capture.time) >= utc_midnight(self.start))
        if self.end:
            df = df.filter(F.col(capture.time) < utc_midnight(self.end))
        return df

    def days(self, capture: Capture) -> list[date]:
        """Return the distinct UTC ingestion dates in ascending order."""
        days_df = self.read(capture).select(utc_day(F.col(capture.time))).distinct()
        return sorted(day for (day,) in days_df.collect())

    def lines(
        self, dataset: Dataset, read_filter: ReadFilter = ReadFilter()
    ) -> DataFrame:
        """Read raw records with arrival metadata, converting stations to the lake's format."""
        capture = CAPTURE_BY_DATASET[dataset]
        lines_df = capture.as_lines(self.read(capture))
        if dataset is STATIONS:
            lines_df = curate.convert_stations(lines_df, self.lookups.keys())
        return lines_df.filter(read_filter.condition())

    def stations(self) -> DataFrame:
        """Return the result of a full load of `bases`, without using a warehouse."""
        return self._stations

    @cached_property
    def _stations(self) -> DataFrame:
        return curate.curate_stations(self.lines(STATIONS))

    def daily(self) -> DataFrame:
        """Return the result of a full load of `dias`, without using a warehouse."""
        return curate.curate_daily(self.lines(DAILY), self.stations())

    def monthly(self) -> DataFrame:
        """Return the result of a full load of `meses`, without using a warehouse."""
        return curate.curate_monthly(self.lines(MONTHLY), self.stations())

    def history(self, dataset: Dataset) -> DataFrame:
        """Like `daily` or `monthly`, but keep unknown stations for a downstream station join."""
        latest_df = curate.get_latest_history(self.lines(dataset), dataset)
        return curate.decode_measures(latest_df, dataset.table).drop(ARRIVAL)

    def forecasts(self, where: Column | None = None) -> DataFrame:
        """Curate the raw records matching `where` into `prediccion` rows with arrival metadata."""
        lines_df = self.lines(FORECASTS)
        return curate.curate_forecasts(
            lines_df if where is None else lines_df.filter(where)
        )
