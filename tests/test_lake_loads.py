"""Test loading from a lake. All input lines are synthetic."""

from datetime import date

from pyspark.sql import functions as F

from meteolake.plans import update
from meteolake.schemas import ARRIVAL, BASES, DAILY, DIAS, MONTHLY
from meteolake.sources.lake import Lake
from tests.support import (
    get_max_codegen_method_size,
    get_executed_plan,
    make_df,
    to_sorted_tuples,
)
from tests.test_lake import put


def test_load_reads_each_lake_line_once(spark, lake, warehouse, monkeypatch):
    warehouse.table(BASES).upsert(make_df(spark, BASES, [("A", "01")]))
    put(
        lake,
        "DIA/base=A/year=2024/data.json.gz",
        '{"fecha": "2024-01-01", "tmax": 1}\n{}',
    )
    n_read = spark.sparkContext.accumulator(0)
    original_text = Lake.text

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    def spy_text(*args):
        lines_df = original_text(*args).filter(F.col("line").isNotNull())
        return lines_df.mapInArrow(count_rows, lines_df.schema)

    monkeypatch.setattr(Lake, "text", spy_text)
    _, report = update.load_changes(warehouse, lake, [DAILY], date(2024, 3, 31))
    assert (
        to_sorted_tuples(warehouse.read(DIAS), "tmax") == [(1,)]
        and report.n_quarantined == 1
    )
    assert n_read.value == 2


def test_wide_record_codegen_stays_within_jit_method_size_limit(lake, configured):
    configured(
        {
            "spark.sql.codegen.hugeMethodLimit": 65535,
            "spark.sql.adaptive.enabled": False,
        }
    )
    line = '{"hr": 1, "HR": 2, "e": 3, "e": null, "Source_Id": 7, "position": 5}'
    put(lake, "MES/base=A/year=2024/data.json.gz", line)
    lines_df = lake.lines(MONTHLY)
    assert get_max_codegen_method_size(lines_df) <= 8_000
    assert to_sorted_tuples(lines_df.select("hr", "e", "glo", f"{ARRIVAL}.*")) == [
        ("2", None, None, None, 7, 5)
    ]


def test_partition_path_is_parsed_per_file_not_per_line(lake):
    for n in range(10):
        put(lake, f"DIA/base={n}/year=2024/data.json.gz", "{}\n{}")
    df = lake.read(DAILY)
    per_line_plan, per_file_plan = get_executed_plan(df).split("MapInArrow")
    assert "/year=" in per_file_plan and "/year=" not in per_line_plan
    assert to_sorted_tuples(df, "base", "file_year") == [
        (str(n // 2), 2024) for n in range(20)
    ]
