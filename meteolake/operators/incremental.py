"""Select which raw data an incremental load reprocesses and which it skips."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions.dates import issue_date, parse_issue_time, utc_midnight
from meteolake.functions.rows import first_matching_condition
from meteolake.schemas import ARRIVAL, FIRST_YEAR, LOOKBACK_DAYS

# The feed may revise a year's data until the end of this month in the following year.
_LAST_MONTH_OF_REVISIONS = 3


def get_open_years(as_of: date) -> list[int]:
    """Return the years whose history may still be revised."""
    in_revision_window = as_of.month <= _LAST_MONTH_OF_REVISIONS
    return list(range(as_of.year - in_revision_window, as_of.year + 1))


def get_years_to_reload(
    stored_years: Collection[int], as_of: date, first_year: int = FIRST_YEAR
) -> list[int]:
    """Return the open years plus the years with no stored data for any station."""
    closed_years = set(stored_years) - set(get_open_years(as_of))
    return sorted(set(range(first_year, as_of.year + 1)) - closed_years)


def get_latest_issue_date(forecasts: DataFrame) -> date | None:
    return forecasts.agg(issue_date(F.max("elaborado"))).first()[0]


def lookback_cutoff(
    latest_issue_date: date | None, lookback_days: int = LOOKBACK_DAYS
) -> date | None:
    """Return the start date of the lookback window, or None (no limit) if nothing is stored."""
    return latest_issue_date and latest_issue_date - timedelta(days=lookback_days)


def issued_after(issue_text: Column, cutoff: Column) -> Column:
    """Check whether a valid issue time is after 00:00 on the `cutoff` date.

    Issue times sort lexicographically, so raw files and row groups can be pruned without parsing.
    """
    return cutoff.isNull() | (
        issue_text > F.concat(cutoff.cast("string"), F.lit("T00:00:00"))
    )


@dataclass(frozen=True)
class ReadFilter:
    """Filter that limits a raw dataset to history `years` or forecasts issued after `cutoff`."""

    years: Collection[int] | None = None
    cutoff: date | None = None

    def condition(self) -> Column:
        if self.years is not None:
            return F.col("file_year").isin(list(self.years))
        return (
            issued_after(F.col("elaborado"), F.lit(self.cutoff))
            if self.cutoff
            else F.lit(True)
        )


def _count_lines(lines: DataFrame, by: str, last_load: date) -> DataFrame:
    is_new = F.col("landed_at") >= utc_midnight(last_load)
    distinct_df = lines.select(by, f"{ARRIVAL}.*").distinct()
    return distinct_df.groupBy(by).agg(
        F.count("*").alias("n_lines"), F.count_if(is_new).alias("n_new_lines")
    )


def select_reload_years(
    lines: DataFrame,
    stored_years: Collection[int],
    as_of: date,
    last_load: date,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Report whether each year is reloaded, why, and how many lines landed since `last_load`."""
    year = F.col("file_year")
    is_selected = year.isin(get_years_to_reload(stored_years, as_of, first_year))
    reason = first_matching_condition(
        {
            "out_of_range": ~year.between(first_year, as_of.year),
            "open": year.isin(get_open_years(as_of)),
            "absent": is_selected,
            "closed": ~is_selected,
        }
    )
    years_df = lines.sparkSession.range(first_year, as_of.year + 1, numPartitions=1)
    return (
        years_df.select(F.col("id").cast("int").alias("file_year"))
        .join(_count_lines(lines, "file_year", last_load), "file_year", "full")
        .select(
            year,
            reason.alias("reason"),
            is_selected.alias("selected"),
            "n_lines",
            "n_new_lines",
        )
        .fillna(0, ["n_lines", "n_new_lines"])
    )


def select_recent_issues(
    lines: DataFrame, cutoff: date | None, last_load: date
) -> DataFrame:
    """Report whether each issue is reloaded and how many lines landed since `last_load`."""
    issue_text = F.col("elaborado")
    is_selected = parse_issue_time(issue_text).isNotNull() & issued_after(
        issue_text, F.lit(cutoff)
    )
    counts = _count_lines(lines, "elaborado", last_load)
    return counts.select(
        issue_text, is_selected.alias("selected"), "n_lines", "n_new_lines"
    )
