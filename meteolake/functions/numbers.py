"""Parsing and normalization of numeric strings.

A number is an optional sign, ASCII digits and an optional fraction, possibly padded. Anything
else is a non-numeric token. Each cast is guarded by that rule, because Spark's own cast would also
accept tokens such as `NaN`, `1d` and `1e3`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteolake.functions.text import PADDING_PATTERN, has_content, matches

NUMBER_PATTERN = r"[+-]?+[0-9]++(?:\.[0-9]++)?+"
_WHOLE_NUMBER_PATTERN = r"[+-]?+[0-9]++(?:\.0++)?+"
_CANONICAL_NUMBER_PATTERN = r"0|-?+(?:[1-9][0-9]*+|0(?=\.))(?:\.[0-9]*[1-9])?"

# Captures the parts of the canonical form: the minus sign unless the value is zero, the integer
# part without leading zeros, and the fraction without trailing zeros.
_SIGNIFICANT_PARTS = (
    r"\A\s*+(?:\+|-(?=[0.]*+\s*+\z)|(-))?0*([0-9]++)(?:(\.[0-9]*[1-9])0*+|\.0++)?\s*+\z"
)


def is_number(text: Column) -> Column:
    return matches(text, PADDING_PATTERN + NUMBER_PATTERN + PADDING_PATTERN)


def number(text: Column, data_type: str = "double") -> Column:
    """Parse a number as `data_type`, or return null. Decimal types round half away from zero."""
    return F.when(is_number(text), text.try_cast(data_type))


def whole_number(text: Column) -> Column:
    """Parse a 32-bit integer, returning null if invalid or if the fractional part is nonzero."""
    is_integer = matches(
        text, PADDING_PATTERN + _WHOLE_NUMBER_PATTERN + PADDING_PATTERN
    )
    return F.when(is_integer, text.try_cast("double").try_cast("int"))


def canonicalize_number(text: Column) -> Column:
    """Return the shortest lossless decimal form (`+08.50` becomes `8.5`), or null if invalid."""
    canonical = F.regexp_replace(text, _SIGNIFICANT_PARTS, "$1$2$3")
    return F.when(matches(text, _CANONICAL_NUMBER_PATTERN), text).when(
        is_number(text), canonical
    )


def convert_decimal_comma(text: Column) -> Column:
    """Convert `1.013,2` to `1013.2`. Not idempotent, so apply it once: `12.5` becomes `125`."""
    return F.replace(F.replace(text, F.lit(".")), F.lit(","), F.lit("."))


def normalize_numeric_text(
    text: Column, decimal_comma: bool = False, keep_tokens: bool = True
) -> Column:
    """Canonicalize numbers and map blanks to null. Tokens become null unless `keep_tokens`."""
    value = canonicalize_number(convert_decimal_comma(text) if decimal_comma else text)
    value = F.when(has_content(text), F.coalesce(value, text)) if keep_tokens else value
    if not decimal_comma:
        return value
    # Fast path: most numbers only need the decimal comma replaced, which one regex match detects.
    is_canonical = matches(text, _CANONICAL_NUMBER_PATTERN.replace(r"\.", ","))
    return F.when(is_canonical, F.replace(text, F.lit(","), F.lit("."))).otherwise(
        value
    )
