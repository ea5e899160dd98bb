"""Tests for incremental updates: input selection, crash recovery and idempotency."""

from datetime import date
from functools import partial

import pytest
from hypothesis import given

from meteolake.operators import incremental, rollups
from meteolake.plans import load, refresh, update
from meteolake.plans.drill import simulate_crash_before_commit
from meteolake.plans.update import DataQualityError, UpdateOptions
from meteolake.schemas import (
    BASES,
    DAILY,
    DIAS,
    FORECASTS,
    HISTORY,
    MESES,
    MUN_PREDICCION,
    PREDICCION,
    PROV_DIAS,
    PROV_SEMANAS,
)
from meteolake.sources import captures as tables
from meteolake.sources.captures import Captures
from meteolake.sources.warehouse import Warehouse
from tests.odd_captures import write_capture
from tests.support import assert_same_rows, make_lines_df, to_sorted_tuples, parse_utc
from tests.test_lake import FORECAST_XML

FEBRUARY = {"landed_at": parse_utc("2024-02-01")}
MARCH = {"landed_at": parse_utc("2024-03-15")}
FIRST_RUN = date(2024, 2, 29)
SECOND_RUN = date(2024, 3, 31)


def day(landing_metadata, fecha, tmax, **overrides):
    return (
        dict(
            landing_metadata, base="A", file_year=int(fecha[:4]), fecha=fecha, tmax=tmax
        )
        | overrides
    )


def make_forecast_line(landing_metadata, elaborado, fecha):
    return dict(
        landing_metadata,
        elaborado=elaborado,
        fecha=fecha,
        municipio="28079",
        uv_max="1",
    )


@pytest.fixture
def captures(spark, tmp_path):
    rows_by_capture = {
        tables.STATION_INVENTORY: [
            dict(FEBRUARY, indicativo="A", provincia="Madrid"),
            {
                "landed_at": parse_utc("2024-04-01"),
                "indicativo": "A",
                "provincia": "Toledo",
            },
        ],
        tables.DAILY_RECORDS: [
            day(FEBRUARY, "2020-01-01", "1"),
            day(FEBRUARY, "2023-01-01", "2"),
            day(MARCH, "2020-01-01", "3"),
            day(MARCH, "2023-01-01", "4"),
            day(MARCH, "2021-01-01", "5", file_year=2023),
            day(MARCH, "2021-01-01", "6", sol="s/d"),
            day(MARCH, "2024-01-01", "7", base="unlisted"),
        ],
        tables.MONTHLY_RECORDS: [
            dict(MARCH, base="A", file_year=2020, fecha="2020-1", hr="50")
        ],
        tables.FORECAST_RECORDS: [
            make_forecast_line(FEBRUARY, "2024-01-20T00:30:00", "2024-01-20"),
            make_forecast_line(MARCH, "2024-01-10T00:00:00", "2024-01-10"),
            make_forecast_line(MARCH, "2024-01-10T00:00:01", "2024-01-11"),
        ],
        tables.FORECAST_DOCS: [],
    }
    for capture, rows in rows_by_capture.items():
        write_capture(tmp_path, capture, rows)
    return Captures(spark, str(tmp_path))


def run(warehouse, captures, as_of, datasets=HISTORY, **options):
    source = captures.before(as_of)
    return update.run_update(
        warehouse, source, datasets, as_of, UpdateOptions(**options)
    )


def assert_rollups_are_current(warehouse):
    expected_daily_df = rollups.province_daily(
        *(warehouse.read(spec) for spec in (DIAS, MESES, BASES))
    )
    assert_same_rows(warehouse.read(PROV_DIAS), expected_daily_df)
    assert_same_rows(
        warehouse.read(PROV_SEMANAS), rollups.province_weekly(expected_daily_df)
    )


def test_previous_year_is_reloaded_through_march():
    stored_years = [year for year in range(1972, 2025) if year != 1980]
    assert incremental.get_years_to_reload(stored_years, date(2024, 3, 31)) == [
        1980,
        2023,
        2024,
    ]
    assert incremental.get_years_to_reload(stored_years, date(2024, 4, 1)) == [
        1980,
        2024,
    ]


def test_update_skips_closed_years_until_full_reload(warehouse, captures):
    run(warehouse, captures, FIRST_RUN, [DAILY])
    _, report = run(warehouse, captures, SECOND_RUN, [DAILY])
    assert (report.n_rows, report.n_misfits, report.n_quarantined) == (2, 1, 1)
    assert to_sorted_tuples(warehouse.read(DIAS), "tmax") == [(1,), (4,), (6,)]
    run(warehouse, captures, SECOND_RUN, [DAILY], full_reload=True)
    assert to_sorted_tuples(warehouse.read(PROV_SEMANAS), "tmax") == [(3,), (4,), (6,)]
    assert to_sorted_tuples(warehouse.quarantined("dias"), "reason") == [
        ("unknown_station",)
    ]


def test_update_recovers_from_crash_before_each_table_commit(warehouse, captures):
    run(warehouse, captures, FIRST_RUN)
    job = partial(run, captures=captures, as_of=SECOND_RUN)
    for spec in (BASES, MESES, DIAS, PROV_DIAS, PROV_SEMANAS):
        before = warehouse.table(spec).snapshot()
        simulate_crash_before_commit(warehouse, spec, job)
        assert warehouse.table(spec).snapshot() == before
    job(warehouse)
    assert to_sorted_tuples(warehouse.read(PROV_DIAS), "tmax", "hr") == [
        (1, 50),
        (4, None),
        (6, None),
    ]
    assert_rollups_are_current(warehouse)


def test_station_province_change_refreshes_rollups_for_closed_years(
    warehouse, captures
):
    run(warehouse, captures, FIRST_RUN)
    update.load_changes(warehouse, captures, HISTORY, date(2024, 4, 2))
    patch_df = refresh.refresh_affected_weeks(warehouse)
    assert set(to_sorted_tuples(patch_df, "provincia", "removed")) == {
        ("28", True),
        ("45", False),
    }
    assert_rollups_are_current(warehouse)
    assert refresh.refresh_affected_weeks(warehouse).isEmpty()


def test_rerun_on_unchanged_input_skips_data_writes_and_rollup_refresh(
    warehouse, captures
):
    datasets = (*HISTORY, FORECASTS)
    rollup_specs = (PROV_DIAS, PROV_SEMANAS, MUN_PREDICCION)

    def get_warehouse_state():
        writes = [
            warehouse.table(spec).snapshot().writes
            for spec in (BASES, DIAS, PREDICCION)
        ]
        return writes, [warehouse.table(spec).snapshot() for spec in rollup_specs]

    run(warehouse, captures, FIRST_RUN, datasets)
    before = get_warehouse_state()
    for as_of in (FIRST_RUN, date(2024, 3, 1)):
        assert not any(
            report.n_rows for report in run(warehouse, captures, as_of, datasets)
        )
    assert get_warehouse_state() == before


def test_load_does_not_commit_when_quarantine_write_fails(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(Warehouse, "quarantine", lambda *_: 1 / 0)
    lines_df = make_lines_df(
        spark,
        FORECASTS,
        [make_forecast_line(MARCH, "2024-01-10T00:00:00", "2024-01-10")],
    )
    with pytest.raises(ZeroDivisionError):
        load.load_forecasts(warehouse, lines_df)
    assert warehouse.read(PREDICCION).isEmpty()


@pytest.fixture
def aggregated(monkeypatch):
    """Return a helper that spies on a rollup function, recording each call's first argument."""

    def spy_on(func_name):
        original, inputs = getattr(rollups, func_name), []
        monkeypatch.setattr(
            rollups, func_name, lambda *args: inputs.append(args[0]) or original(*args)
        )
        return inputs

    return spy_on


def test_strict_update_writes_nothing_on_data_quality_error(warehouse, captures):
    expected_message = (
        "'dias.bad_value': 1, 'dias.duplicate_key': 1, 'dias.unknown_station': 1"
    )
    with pytest.raises(DataQualityError, match=expected_message):
        run(warehouse, captures, SECOND_RUN, (*HISTORY, FORECASTS), strict=True)
    assert not warehouse.root.exists()
    run(warehouse, captures, FIRST_RUN, [DAILY], strict=True)
    assert warehouse.read(DIAS).count() == 2


def test_lookback_window_starts_just_after_local_midnight(warehouse, captures):
    run(warehouse, captures, FIRST_RUN, [FORECASTS])
    rollup_table = warehouse.table(MUN_PREDICCION)
    before = rollup_table.snapshot()
    run(warehouse, captures, SECOND_RUN, [FORECASTS])
    assert [
        forecast_date.day
        for (forecast_date,) in to_sorted_tuples(warehouse.read(PREDICCION), "fecha")
    ] == [11, 20]
    assert rollup_table.snapshot().changed_since(before) == {"2024-01-08"}


def test_end_to_end_requires_dataset_and_skips_load_without_files(
    captures, lake, warehouse
):
    with pytest.raises(ValueError, match="dataset"):
        update.run_end_to_end(captures, lake, warehouse, [], SECOND_RUN)
    assert (
        update.run_end_to_end(captures, lake, warehouse, [FORECASTS], SECOND_RUN) == []
    )
    assert not warehouse.root.exists()


def test_collected_files_are_loaded_exactly_once_after_restart(
    tmp_path, captures, lake, warehouse
):
    forecast_doc = {"provincia": "01", "municipio": "01001", "body": FORECAST_XML}
    write_capture(
        tmp_path,
        tables.FORECAST_DOCS,
        [dict(forecast_doc, fetched_at=parse_utc("2024-01-02T09:00"))],
    )
    update.run_collection(captures, lake, [FORECASTS])
    job = partial(
        update.run_end_to_end, captures, lake, warehouse, [FORECASTS], SECOND_RUN
    )
    assert [report.n_rows for report in job()] == [2]
    assert job() == []
