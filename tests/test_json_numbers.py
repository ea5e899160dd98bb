"""Test that JSON numeric literals are preserved verbatim, whether or not a line is rewritten."""

from pyspark.sql import functions as F

from meteolake.functions import json
from meteolake.functions.numbers import canonicalize_number
from tests.support import make_df, to_sorted_tuples


def test_short_numbers_are_preserved_without_rewriting_the_line(spark, monkeypatch):
    monkeypatch.setattr(json, "with_quoted_numbers", lambda *_: F.lit("{}"))
    hundredths = (
        (F.col("id").cast("decimal(9,0)") / 100).cast("decimal(9,2)").cast("string")
    )
    df = spark.range(-9_999, 10**6).select(
        F.regexp_replace(hundredths, "0$", "").alias("text")
    )
    parsed = json.parse_object(F.concat(F.lit('{"a": '), "text", F.lit("}")))["a"]
    assert df.filter(~parsed.eqNullSafe(F.col("text"))).count() == 0


def test_edge_case_numeric_literals_are_preserved_verbatim(spark):
    numbers = [
        "-0",
        "-0.0",
        "0.0005",
        "1.50",
        "12345678.0",
        "1e3",
        "1E+3",
        "7",
        "9" * 30,
    ]
    lines_df = make_df(
        spark, "line string", [(f'{{"b":1,"a" : {n} }}',) for n in numbers]
    )
    assert to_sorted_tuples(
        lines_df.select(json.parse_object(F.col("line"))["a"])
    ) == sorted(zip(numbers))


def test_canonical_numbers_are_not_rewritten(spark, monkeypatch):
    monkeypatch.setattr("meteolake.functions.numbers._SIGNIFICANT_PARTS", "()()().+")
    canonical = ["0", "-0.5", "10", "1013.02"]
    non_canonical = ["-0", "0.0", "08", "+1", "1.50", " 7"]
    df = make_df(spark, "text string", zip(canonical + non_canonical))
    unchanged_df = df.filter(canonicalize_number(F.col("text")) == F.col("text"))
    assert to_sorted_tuples(unchanged_df) == sorted(zip(canonical))
