"""Strict JSON parsing into string maps.

`from_json` is lenient in three ways that matter for raw data: it ignores content after the first
value, it accepts single quotes and `NaN`, and it reformats numbers. These expressions handle all
three, so a truncated or malformed payload is never treated as valid.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_MAP = "map<string,string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Skips strings and punctuation from the end of the previous match, then captures a numeric value.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=\s*+[,\]}])"
)

# Matches a nested value, or a number that might not round-trip through the parser unchanged.
_ROUND_TRIP_NUMBER_PATTERN = (
    r"0|-?[1-9][0-9]{0,17}+|-?(?:0|[1-9][0-9]{0,3}+)\.(?:[0-9]?[1-9]|0)"
)
_NEEDS_QUOTES_PATTERN = (
    rf'"\s*+:\s*+(?:[\[{{]|(?=[0-9-])(?!(?:{_ROUND_TRIP_NUMBER_PATTERN})[,}}]))'
)


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), body)[0]


def parse_strict(text: Column, data_type: str) -> Column:
    """Parse text as exactly one JSON value of `data_type`, returning null if invalid."""
    # The parser reaches the null sentinel only if the value is followed by nothing but whitespace.
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(",null]")),
        f"array<{data_type}>",
        _STRICT_JSON_OPTIONS,
    )
    return _bind_once(
        parsed,
        lambda items: F.when((F.size(items) == 2) & F.get(items, 1).isNull(), items[0]),
    )


def is_json(text: Column) -> Column:
    """Check whether text is one complete JSON value other than `null`."""
    return parse_strict(text, "string").isNotNull()


def with_quoted_numbers(text: Column, prefix: str = "") -> Column:
    """Convert each numeric literal in JSON text to a string, prepending `prefix`."""
    return F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{prefix}$2"')


def parse_object(text: Column, number_prefix: str = "") -> Column:
    """Parse a JSON object into a string map, keeping numbers verbatim after `number_prefix`."""
    quoted = with_quoted_numbers(text, number_prefix)
    if not number_prefix:
        quoted = F.when(text.rlike(_NEEDS_QUOTES_PATTERN), quoted).otherwise(text)
    return parse_strict(quoted, STRING_MAP)


def lowercase_keys(record: Column) -> Column:
    """Lowercase a map's keys, keeping the last value when keys collide."""

    def rebuild_map(keys: Column) -> Column:
        values = F.map_values(record)
        distinct_keys = F.array_distinct(keys)
        last_values = F.transform(
            distinct_keys,
            lambda key: F.element_at(
                values, -F.array_position(F.reverse(keys), key).cast("int")
            ),
        )
        no_collision = F.size(distinct_keys) == F.size(keys)
        return F.map_from_arrays(
            distinct_keys, F.when(no_collision, values).otherwise(last_values)
        )

    return _bind_once(
        F.transform(F.map_keys(record), lambda key: F.lower(key)), rebuild_map
    )


def extract_fields(record: Column, names: Iterable[str]) -> Column:
    """Extract one column per lowercase name, using the last case-insensitive key match.

    The lambda keeps the lookups out of Spark's codegen, where dozens of them would exceed the JVM
    method size limit. The generator prevents downstream filters from re-evaluating them.
    """

    def build_struct(entries: Column) -> Column:
        keys, values = entries["keys"], entries["values"]
        return F.struct(
            *(F.get(values, F.array_position(keys, n) - 1).alias(n) for n in names)
        )

    reversed_entries = F.struct(
        F.reverse(F.transform(F.map_keys(record), lambda key: F.lower(key))).alias(
            "keys"
        ),
        F.reverse(F.map_values(record)).alias("values"),
    )
    return F.inline(F.transform(F.array(reversed_entries), build_struct))
