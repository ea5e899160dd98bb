"""Column-level cleaning transformations for raw string data. None of them triggers a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions import dates, weather
from meteolake.functions.numbers import normalize_numeric_text
from meteolake.functions.rows import with_pushdown_barrier
from meteolake.schemas import CLOCK_COLUMNS, FEED_TIME_ZONE, WIND_COLUMNS

_PERIOD_PARSERS = {"day": dates.parse_day, "month": dates.parse_month}


def _transform_columns(
    df: DataFrame, columns: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    return df.withColumns({name: transform(F.col(name)) for name in columns})


def _null_if_token(text: Column, tokens: Sequence[str]) -> Column:
    return F.when(~text.isin(*tokens), text)


def coerce_numbers(
    df: DataFrame,
    columns: Iterable[str],
    decimal_comma: bool = False,
    keep_tokens: bool = True,
) -> DataFrame:
    """Normalize numeric strings to their shortest plain form and blanks to null, without casting."""
    return _transform_columns(
        df,
        columns,
        lambda text: normalize_numeric_text(text, decimal_comma, keep_tokens),
    )


def convert_coordinates(
    df: DataFrame, columns: Iterable[str] = ("latitud", "longitud")
) -> DataFrame:
    """Convert `DDMMSS` coordinates with a hemisphere to signed decimal degrees."""
    return _transform_columns(df, columns, weather.coordinate)


def decode_clock_times(
    df: DataFrame, columns: Iterable[str] = CLOCK_COLUMNS
) -> DataFrame:
    """Convert times of day to HH.MM numbers, with -1 meaning multiple times."""
    return _transform_columns(df, columns, weather.clock_time)


def decode_precipitation(df: DataFrame, column: str = "prec") -> DataFrame:
    """Convert precipitation readings, including special tokens, to millimetres."""
    return _transform_columns(df, [column], weather.precipitation)


def convert_wind_speed(
    df: DataFrame, columns: Iterable[str] = WIND_COLUMNS
) -> DataFrame:
    """Convert km/h to m/s so that forecasts are comparable with observations."""
    return _transform_columns(df, columns, weather.wind_speed)


def null_sentinels(
    df: DataFrame,
    columns: Iterable[str],
    tokens: Sequence[str] = (weather.NO_DATA_TOKEN,),
) -> DataFrame:
    """Replace values that exactly match one of `tokens` with null."""
    return _transform_columns(df, columns, lambda text: _null_if_token(text, tokens))


def reduce_period_values(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Reduce each array of intraday period values to a single daily value."""
    return _transform_columns(df, columns, weather.day_value)


def parse_periods(
    df: DataFrame, column: str, grain: Literal["day", "month"]
) -> DataFrame:
    """Parse day or month strings as dates, or null if invalid. Months map to their first day."""
    return _transform_columns(df, [column], _PERIOD_PARSERS[grain])


def localize_issue_times(
    df: DataFrame, column: str = "elaborado", time_zone: str = FEED_TIME_ZONE
) -> DataFrame:
    """Parse local times in `time_zone` as timestamps, or null if invalid."""
    return _transform_columns(
        df, [column], lambda text: dates.parse_issue_time(text, time_zone)
    )


def drop_empty_records(
    df: DataFrame,
    key: Sequence[str],
    measures: Sequence[str],
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Drop rows where any key column is null, or every measure is null or in `null_tokens`."""
    values = [
        _null_if_token(F.col(name), null_tokens) if null_tokens else name
        for name in measures
    ]
    is_valid = F.coalesce(*values).isNotNull()
    for name in key:
        is_valid &= F.col(name).isNotNull()
    # Without the barrier, Catalyst would infer 2**n constraints from a filter on n computed columns.
    flagged_df = df.withColumn("_keep", is_valid).withColumn(
        "_keep", with_pushdown_barrier(F.col("_keep"))
    )
    return flagged_df.filter("_keep").drop("_keep")
