"""Parsers for the feed's times of day, precipitation, wind, coordinates and forecast periods."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteolake.functions.numbers import number, canonicalize_number
from meteolake.functions.text import PADDING_PATTERN, matches

# Known tokens and the sentinel values that represent them in the curated tables.
SEVERAL_TIMES_TOKEN = "varias"
SEVERAL_TIMES = -1.0
TRACE_TOKEN, TRACE_MM = "Ip", 0.09
ACCUMULATED_TOKEN = "Acum"
NO_DATA_TOKEN = "nodato"

WET_DAY_MM = 0.1
_CLOCK_TIME_PATTERN = (
    PADDING_PATTERN + r"[+-]?+[0-9]++(?:[:.][0-9]++)?+" + PADDING_PATTERN
)
_KMH_PER_METRE_PER_SECOND = Decimal("3.6")


def clock_time(text: Column) -> Column:
    """Parse `14:30` as 14.30 (not fractional hours), `14` as 14 and `Varias` as -1."""
    decimal_text = F.replace(text, F.lit(":"), F.lit("."))
    parsed = F.when(
        matches(text, _CLOCK_TIME_PATTERN),
        decimal_text.try_cast("decimal(4,2)").cast("double"),
    )
    return F.coalesce(
        parsed, F.when(F.lower(text) == SEVERAL_TIMES_TOKEN, SEVERAL_TIMES)
    )


def precipitation(text: Column) -> Column:
    """Parse millimetres to two decimals. A trace is 0.09; rain recorded on a later day is null."""
    measured = number(text, "decimal(5,2)").cast("double")
    return F.when(text == TRACE_TOKEN, TRACE_MM).otherwise(measured)


def wind_speed(kmh: Column) -> Column:
    """Convert km/h text to m/s (the unit of observed wind), rounded to four decimals.

    Speeds of 10,000 km/h or more become null.
    """
    speed = number(kmh, "decimal(24,20)") / F.lit(_KMH_PER_METRE_PER_SECOND)
    return F.round(speed, 4).cast("double")


def coordinate(text: Column) -> Column:
    """Convert `DDMMSS` and a hemisphere to decimal degrees, negative for south and west."""
    degrees, minutes, seconds = (
        text.substr(pos, 2).try_cast("int") for pos in (1, 3, 5)
    )
    sign = F.when(text.substr(7, 1).isin("S", "W"), -1).otherwise(1)
    return F.when(
        matches(text, r"(?s)[0-9]{6}."),
        sign * (degrees + minutes / 60 + seconds / 3600),
    )


def day_value(periods: Column) -> Column:
    """Reduce a day's forecast periods to a single numeric string.

    The first period covers the whole day and takes precedence if it is numeric. The feed blanks it
    once the day has begun, so the fallback is the maximum numeric value of the remaining periods.
    """
    by_value = F.transform(
        periods, lambda text: F.struct(number(text).alias("value"), text.alias("text"))
    )
    return F.coalesce(
        canonicalize_number(F.get(periods, 0)),
        canonicalize_number(F.array_max(by_value)["text"]),
    )


def extract_province_code(municipality: Column) -> Column:
    return municipality.substr(1, 2)
