"""Test that an initial load shuffles once and still writes few files. All lines are synthetic."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from meteolake.operators import curate, slices
from meteolake.plans import load
from meteolake.schemas import ARRIVAL, BASES, DAILY, DIAS, FORECASTS, PREDICCION
from tests.support import assert_same_rows, make_lines_df, get_executed_plan, make_df


@pytest.fixture
def shuffles(monkeypatch):
    """Record the shuffle count of the latest write to each warehouse folder."""
    counts = {}
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        table_name = path.partition("/warehouse/")[2].partition("/")[0]
        counts[table_name] = get_executed_plan(writer._df).count(" Exchange ")
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(slices, "_MOST_ROWS", 40)
    return counts


def count_files_per_partition(df):
    return Counter(Path(file).parent.name for file in df.inputFiles())


@pytest.mark.parametrize("n_landings, n_shuffles", [(2, 1), (100, 2)])
def test_initial_history_load_shuffles_once_unless_station_key_is_skewed(
    spark, warehouse, shuffles, n_landings, n_shuffles
):
    stations_df = make_df(spark, BASES, [(str(n), "01") for n in range(60)])
    warehouse.table(BASES).upsert(stations_df)
    days = [(str(n), "2024-01-01") for n in range(61)] * 2 + [
        ("0", "1999-01-01")
    ] * n_landings
    rows = [
        {"base": base, "fecha": day, "tmax": str(n)}
        for n, (base, day) in enumerate(days)
    ]
    lines_df = make_lines_df(spark, DAILY, rows)
    assert load.load_history(warehouse, DAILY, lines_df).n_rows == 61
    assert shuffles[DIAS.name] == n_shuffles
    assert_same_rows(warehouse.read(DIAS), curate.curate_daily(lines_df, stations_df))
    assert count_files_per_partition(warehouse.read(DIAS)) == {
        "part=1999": 1,
        "part=2024": 3,
    }


def make_forecast_lines_df(spark):
    issue = {
        "elaborado": "2024-01-08T08:00:00",
        "provincia": "01",
        "fecha": "2024-01-09",
    }
    rows = [dict(issue, municipio=f"01{n % 60:03}", uv_max=str(n)) for n in range(120)]
    return make_lines_df(spark, FORECASTS, rows)


def test_initial_forecast_load_shuffles_once(spark, warehouse, shuffles):
    lines_df = make_forecast_lines_df(spark)
    assert load.load_forecasts(warehouse, lines_df).n_rows == 60
    assert shuffles[PREDICCION.name] == 1
    assert_same_rows(
        warehouse.read(PREDICCION), curate.curate_forecasts(lines_df).drop(ARRIVAL)
    )
    assert count_files_per_partition(warehouse.read(PREDICCION)) == {
        "part=2024-01-08": 3
    }
