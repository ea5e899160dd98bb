"""Date, month and issue time expressions, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteolake.functions.text import matches
from meteolake.schemas import FEED_TIME_ZONE

_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_DAY_PATTERN = _YEAR_PATTERN + r"-[0-9]{2}-[0-9]{2}"
_MONTH_PATTERN = _YEAR_PATTERN + r"-(?:0?[1-9]|1[0-2])"
_WALL_TIME_PATTERN = _DAY_PATTERN + r"T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

_HOUR_SECONDS = 3600
_DAY_SECONDS = 24 * _HOUR_SECONDS


def parse_day(text: Column) -> Column:
    """Parse a strict `yyyy-MM-dd` date, returning null if invalid."""
    return F.when(matches(text, _DAY_PATTERN), text.try_cast("date"))


def parse_month(text: Column) -> Column:
    """Parse `yyyy-M` or `yyyy-MM` as the first day of the month, returning null if invalid."""
    return F.when(matches(text, _MONTH_PATTERN), text.try_cast("date"))


def is_annual_summary(text: Column) -> Column:
    """Check whether a monthly period is month 13, the feed's annual summary. Never null."""
    return text.isNotNull() & text.endswith("-13")


def parse_issue_time(text: Column, time_zone: str = FEED_TIME_ZONE) -> Column:
    """Parse a `yyyy-MM-ddTHH:mm:ss` local time as a UTC timestamp, returning null if invalid.

    Ambiguous times in the autumn DST overlap resolve to the earlier instant. Nonexistent times in
    the spring DST gap shift forward by one hour.
    """
    local_seconds = (
        F.unix_date(text.substr(1, 10).try_cast("date")).cast("bigint") * _DAY_SECONDS
        + text.substr(12, 2).try_cast("int") * _HOUR_SECONDS
        + text.substr(15, 2).try_cast("int") * 60
        + text.substr(18, 2).try_cast("int")
    )
    timestamp = F.to_utc_timestamp(F.timestamp_seconds(local_seconds), time_zone)
    return F.when(matches(text, _WALL_TIME_PATTERN), timestamp)


def utc_day(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _DAY_SECONDS).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / _HOUR_SECONDS) * _HOUR_SECONDS
    )


def utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time.min, timezone.utc)


def issue_date(timestamp: Column, time_zone: str = FEED_TIME_ZONE) -> Column:
    """Return a timestamp's local date in the feed's time zone."""
    return utc_day(F.from_utc_timestamp(timestamp, time_zone))


def lead_days(issued_at: Column, day: Column) -> Column:
    """Return the forecast lead time in days from its issue date."""
    return F.datediff(day, issue_date(issued_at))


def week_start(day: Column) -> Column:
    return F.trunc(day, "week")


def iso_year(day: Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), day)


def is_leap_year(year: Column) -> Column:
    return F.dayofyear(F.make_date(year, F.lit(12), F.lit(31))) == 366
