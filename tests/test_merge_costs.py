"""Test which data is shuffled during loads and merges."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from meteolake.functions.rows import row_hash
from meteolake.operators.changes import HistoryTables, find_affected_weeks
from meteolake.operators.merge import compare_with_stored
from meteolake.plans import load
from meteolake.schemas import BASES, DAILY, DIAS, MESES, TableSpec, parse_ddl
from meteolake.sources import table as tables
from meteolake.sources.table import Table
from meteolake.streaming.history import merge_history_lines
from tests.support import make_lines_df, get_executed_plan, make_df, to_sorted_tuples

NUMBERS_SPEC = TableSpec("numbers", ("id",), parse_ddl("id bigint, a bigint, b bigint"))
SAMPLE_LINE = {"base": "A", "fecha": str(date(2024, 1, 1)), "tmax": "1"}


@pytest.fixture
def written_plans(monkeypatch, configured):
    """Record the plan of each table write, with auto-broadcast off to simulate large tables."""
    configured({"spark.sql.autoBroadcastJoinThreshold": -1})
    plans, original_write = [], Table._write

    def spy_write(table, df, *args, **kwargs):
        plans.append(get_executed_plan(df))
        return original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "_write", spy_write)
    return plans


@pytest.mark.parametrize("broadcast", [True, False])
def test_upsert_copies_unchanged_rows_by_position(
    spark, warehouse, written_plans, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(tables, "_BROADCAST_BLOCKS", 0)
    table = warehouse.table(NUMBERS_SPEC)
    updated_ids = {0, 63, 64, 4095, 4096, 8999}
    table.upsert(spark.range(9000).selectExpr("id", "id AS a", "bigint(null) AS b"))
    assert (
        table.upsert(
            make_df(spark, NUMBERS_SPEC, [(n, None, n) for n in updated_ids])
        ).n_rows
        == 6
    )
    assert ("Exchange hashpartitioning" not in written_plans[-1]) == broadcast
    expected = [(n, None, n) if n in updated_ids else (n, n, None) for n in range(9000)]
    assert to_sorted_tuples(table.read()) == expected


def test_load_avoids_sort_merge_join_with_stations(spark, warehouse, written_plans):
    warehouse.table(BASES).upsert(make_df(spark, BASES, [("A", "01")]))
    load.load_history(warehouse, DAILY, make_lines_df(spark, DAILY, [SAMPLE_LINE]))
    assert "SortMergeJoin" not in "".join(written_plans)


def test_row_hash_distinguishes_null_positions(spark):
    values = [
        (n, a, b)
        for n, (a, b) in enumerate([(1, None), (None, 1), (None, None), (0, 0)])
    ]
    assert (
        make_df(spark, NUMBERS_SPEC, values).select(row_hash("ab")).distinct().count()
        == 4
    )


def test_stored_rows_are_compared_by_hash_regardless_of_integer_width(spark):
    stored_df = spark.range(2).selectExpr("id", "id AS a")
    batch_df = make_df(spark, "id bigint, a int", [(0, 0), (1, None), (2, 2)])
    compared_df = compare_with_stored(batch_df, stored_df, ["id"])
    assert "xxhash64" in get_executed_plan(compared_df)
    assert to_sorted_tuples(compared_df, "id", "status") == [
        (0, "unchanged"),
        (1, "updated"),
        (2, "inserted"),
    ]


def test_micro_batch_avoids_sort_merge_join_with_stations(
    spark, warehouse, written_plans
):
    warehouse.table(BASES).upsert(make_df(spark, BASES, [("A", "01")]))
    merge_history_lines(warehouse, DAILY, make_lines_df(spark, DAILY, [SAMPLE_LINE]))
    assert "SortMergeJoin" not in "".join(written_plans)


def test_find_affected_weeks_does_not_shuffle_by_station(spark, configured):
    configured({"spark.sql.autoBroadcastJoinThreshold": -1})
    stations_df = F.broadcast(make_df(spark, BASES, [("A", "01"), ("B", "01")]))
    unchanged, swapped, added = (date(2024, 1, n) for n in (1, 8, 15))

    def make_history(*rows):
        daily_df = make_df(spark, DIAS, [("A", unchanged, 1), *rows])
        return HistoryTables(
            daily_df, make_df(spark, MESES, [("A", unchanged, 1)]), stations_df
        )

    old = make_history(("A", swapped, 1), ("B", swapped, 2))
    affected_df = find_affected_weeks(
        old, make_history(("A", swapped, 2), ("B", swapped, 1), ("A", added, None))
    )
    assert "hashpartitioning(base" not in get_executed_plan(affected_df)
    assert to_sorted_tuples(affected_df) == [("01", swapped), ("01", added)]
