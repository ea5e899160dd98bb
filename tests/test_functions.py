"""Test column expressions on individual values. Malformed inputs are synthetic."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meteolake.functions import json, numbers, weather
from tests import brute_force
from tests.support import to_records, make_df, parse_utc


def evaluate(spark, function, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [
        row["result"]
        for row in to_records(df.select(function(F.col("value")).alias("result")))
    ]


def test_day_value_uses_first_period_and_falls_back_to_max(spark):
    days = [
        ["0", "90"],
        ["", "5", "40.0"],
        ["nodato", "-2", "-10"],
        ["", "x"],
        [],
        None,
    ]
    actual = evaluate(spark, weather.day_value, days, "array<string>")
    assert actual == ["0", "40", "-2", None, None, None]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.text("0019.,+- \nx", max_size=8), min_size=50, max_size=100),
    st.booleans(),
)
def test_numeric_normalization_matches_decimal_arithmetic(spark, texts, decimal_comma):
    actual = evaluate(
        spark, lambda text: numbers.normalize_numeric_text(text, decimal_comma), texts
    )
    assert actual == [
        brute_force.normalize_number(text, decimal_comma) for text in texts
    ]


def test_parse_object_accepts_only_valid_json_after_truncation_or_deletion(spark):
    valid_json = '{"fecha": "2020-01-01", "a": -1.50e2, "b": "x\\"y", "c": [1, {"d": true}], "e": null}'
    texts = [valid_json[:index] for index in range(len(valid_json))]
    texts += [
        valid_json[:index] + valid_json[index + 1 :] for index in range(len(valid_json))
    ]
    actual = evaluate(spark, lambda text: json.parse_object(text).isNotNull(), texts)
    assert dict(zip(texts, actual)) == {
        t: type(brute_force.parse_json(t)) is tuple for t in texts
    }
