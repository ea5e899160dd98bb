"""Trimming and regex matching of raw text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\r\n"
PADDING_PATTERN = r"[ \t\r\n]*+"


def trimmed(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def trim_to_null(text: Column) -> Column:
    """Trim text, returning null if the result is empty."""
    return F.when(has_content(text), trimmed(text))


def has_content(text: Column) -> Column:
    """Check whether text is neither null nor blank. Never null."""
    return text.isNotNull() & (trimmed(text) != "")


def matches(text: Column, pattern: str) -> Column:
    """Check for a full regex match. Unlike `$`, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def first_group(text: Column, pattern: str) -> Column:
    """Return the first capture group of the first match, or null if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)
