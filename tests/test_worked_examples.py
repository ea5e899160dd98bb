"""Edge-case tests for the analytics reports, with hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from meteolake.analytics import (
    climate,
    drought,
    extremes,
    forecasts,
    grid,
    neighbours,
    network,
)
from meteolake.operators import curate
from meteolake.schemas import BASES, DAILY, DIAS, FORECASTS, MESES
from meteolake.sources.captures import STATION_INVENTORY
from tests.support import (
    make_capture_df,
    make_lines_df,
    make_df,
    to_sorted_tuples,
    parse_utc,
)

day = date.fromisoformat


def make_daily_series(measure, start_date, values, base="A"):
    """Build rows for one station on consecutive dates, skipping dates whose value is ``...``."""
    dated_values = (
        (day(start_date) + timedelta(days=offset), value)
        for offset, value in enumerate(values)
    )
    return [
        {"base": base, "fecha": obs_date, measure: value}
        for obs_date, value in dated_values
        if value is not ...
    ]


def make_forecasts_df(spark, *rows):
    """Build curated forecasts from (March 2024 issue day, date, tmax[, overrides]) tuples."""
    lines = [
        {
            "elaborado": f"2024-03-{issue_day}T08:00:00",
            "fecha": fecha,
            "municipio": "28079",
            "temperatura_maxima": tmax,
            "uv_max": "1",
            **dict(*overrides),
        }
        for issue_day, fecha, tmax, *overrides in rows
    ]
    return curate.curate_forecasts(make_lines_df(spark, FORECASTS, lines))


def test_heat_wave_requires_three_consecutive_days_at_or_above_threshold(spark):
    summer_rows = make_daily_series("tmax", "2020-06-01", range(1, 61))
    winter_rows = make_daily_series(
        "tmax", "2021-01-01", [54, 70, 70, ..., 60, 60, None, 60, 53.9]
    )
    short_history_rows = make_daily_series("tmax", "2020-06-01", [40] * 59, base="B")
    assert to_sorted_tuples(
        extremes.heat_waves(
            make_df(spark, DIAS, summer_rows + winter_rows + short_history_rows)
        )
    ) == [
        ("A", day("2020-07-24"), day("2020-07-30"), 7, 54, 60, day("2020-07-30")),
        ("A", day("2021-01-01"), day("2021-01-03"), 3, 54, 70, day("2021-01-02")),
    ]


def test_dry_spell_ends_at_year_end_data_gap_or_ten_percent_wet_stations(spark):
    rows = make_daily_series("prec", "2022-12-30", [0, 0.9, 0, 0, 1, 0, 0, ..., 0])
    rows += [
        row
        for base in "BCDEFGHIJ"
        for row in make_daily_series("prec", "2023-01-03", [0], base)
    ]
    stations_df = make_df(spark, BASES, [(base, "28") for base in "ABCDEFGHIJ"])
    assert to_sorted_tuples(
        extremes.dry_spells(make_df(spark, DIAS, rows), stations_df)
    ) == [
        ("28", 2022, day("2022-12-30"), day("2022-12-31"), 2, 2),
        ("28", 2023, day("2023-01-01"), day("2023-01-02"), 2, 5),
    ]


def test_record_breaking_days_compare_within_calendar_month_and_require_earlier_year(
    spark,
):
    rows = make_daily_series("tmax", "2020-01-29", [5, 10, 10, 30])
    rows += make_daily_series("tmax", "2021-01-01", [10, 11, 12])
    rows += make_daily_series("tmin", "2020-03-01", [0]) + make_daily_series(
        "tmin", "2021-03-01", [1, -1]
    )
    assert to_sorted_tuples(
        extremes.record_breaking_days(make_df(spark, DIAS, rows))
    ) == [
        ("A", day("2021-01-02"), "tmax", 11, 10, day("2020-01-30")),
        ("A", day("2021-01-03"), "tmax", 12, 11, day("2021-01-02")),
        ("A", day("2021-03-02"), "tmin", -1, 0, day("2020-03-01")),
    ]


def test_rolling_rainfall_uses_date_ranges_and_resets_water_year_in_october(spark):
    rows = make_daily_series("prec", "2022-10-01", [100])
    rows += make_daily_series("prec", "2023-09-30", [1, None, ..., ..., ..., ..., 2, 4])
    assert to_sorted_tuples(
        climate.rolling_rainfall(make_df(spark, DIAS, rows)).drop("base")
    ) == [
        (day("2022-10-01"), 100, 100, 100, 100, 1),
        (day("2023-09-30"), 1, 1, 101, 101, 2),
        (day("2023-10-01"), 1, 1, 1, None, 1),
        (day("2023-10-06"), 3, 3, 3, 2, 2),
        (day("2023-10-07"), 6, 7, 7, 6, 3),
    ]


def test_outlook_replay_uses_only_forecasts_landed_before_as_of_date(spark):
    forecasts_df = make_forecasts_df(
        spark,
        (10, "2024-03-17", "20", {"landed_at": parse_utc("2024-03-10T23:59")}),
        (11, "2024-03-17", "25", {"landed_at": parse_utc("2024-03-13")}),
    )
    as_of_dates = [date(2024, 3, n) for n in (10, 11, 12, 13, 18)]
    replayed_rows = to_sorted_tuples(
        forecasts.outlook_replay(forecasts_df, as_of_dates),
        "as_of",
        "temperatura_maxima",
    )
    assert [(as_of.day, tmax) for as_of, tmax in replayed_rows] == [
        (11, 20),
        (12, 20),
        (13, 25),
    ]


@pytest.mark.parametrize("split_keys", [False, True])
def test_forecast_revisions_order_by_issue_time_and_break_ties_by_earliest_change(
    spark, split_keys
):
    tmax_by_issue_day = {15: "20", 11: "20", 12: "17", 13: None, 14: "17"}
    revisions = (
        (issue_day, "2024-03-17", tmax) for issue_day, tmax in tmax_by_issue_day.items()
    )
    forecasts_df = make_forecasts_df(spark, *revisions, (11, "2024-03-18", "5"))
    assert to_sorted_tuples(forecasts.forecast_revisions(forecasts_df, split_keys)) == [
        ("28079", day("2024-03-17"), 4, 20, 20, 2, -3, parse_utc("2024-03-12T07:00"))
    ]


@pytest.mark.parametrize("is_hot", [False, True])
def test_observation_revisions_ignore_formatting_differences(
    spark, monkeypatch, is_hot
):
    monkeypatch.setattr(network, "has_hot_key", lambda *_: is_hot)
    lines = [
        {
            "line_id": n,
            "landed_at": parse_utc(f"2024-03-0{n}"),
            "fecha": "2024-01-01",
            "tmed": tmed,
        }
        for n, tmed in enumerate(["5", "5.0", "6", "5", " 5"], 1)
    ]
    lines += [lines[2], {"fecha": "2024-01-02", "sol": "1"}]
    lines = [dict(line, base="A") for line in lines]
    stations_df = make_df(spark, BASES, [("A", "28")])
    assert to_sorted_tuples(
        network.observation_revisions(make_lines_df(spark, DAILY, lines), stations_df)
    ) == [
        (
            "A",
            day("2024-01-01"),
            5,
            2,
            parse_utc("2024-03-01"),
            parse_utc("2024-03-04"),
            5,
            5,
        )
    ]


def test_freshness_counts_missed_issues_since_first_issue_per_municipality(spark):
    other_municipality = {"municipio": "01001"}
    forecasts_df = make_forecasts_df(
        spark,
        *((26, "2024-03-30", "1"), (27, "2024-03-31", "1"), (29, "2024-04-06", "1")),
        *(
            (28, "2024-04-07", "1", other_municipality),
            (30, "2024-04-07", "1", other_municipality),
        ),
    )
    assert to_sorted_tuples(
        forecasts.forecast_freshness(forecasts_df, day("2024-03-31"))
    ) == [
        ("01001", parse_utc("2024-03-30T07:00"), 1, 1, 0),
        ("28079", parse_utc("2024-03-29T07:00"), 2, 2, 2),
    ]


def test_outages_span_years_and_extend_to_latest_report_across_stations(spark):
    rows = make_daily_series("sol", "2023-12-29", [None, 1, None, ..., 1])
    rows += make_daily_series("sol", "2024-01-03", [1], "B")
    assert to_sorted_tuples(network.station_outages(make_df(spark, DIAS, rows))) == [
        ("A", day("2023-12-31"), day("2024-01-01"), 2, False),
        ("A", day("2024-01-03"), day("2024-01-03"), 1, True),
    ]


@pytest.mark.parametrize("is_hot", [False, True])
def test_station_versions_track_each_change_including_reverts(
    spark, monkeypatch, is_hot
):
    monkeypatch.setattr(network, "has_hot_key", lambda *_: is_hot)
    name_history = [(1, None), (2, "overruled"), (2, None), (3, ""), (4, None)]
    lines = [
        {
            "landed_at": parse_utc(f"2024-0{month}-01"),
            "indicativo": "A",
            "provincia": "28",
            "nombre": name,
        }
        for month, name in name_history
    ]
    inventory_df = STATION_INVENTORY.as_lines(
        make_capture_df(spark, STATION_INVENTORY, lines)
    )
    columns = "version_no", "nombre", "valid_from", "valid_to"
    assert to_sorted_tuples(network.station_versions(inventory_df), *columns) == [
        (1, None, parse_utc("2024-01-01"), parse_utc("2024-03-01")),
        (2, "", parse_utc("2024-03-01"), parse_utc("2024-04-01")),
        (3, None, parse_utc("2024-04-01"), None),
    ]


def test_missing_temperatures_are_imputed_from_altitude_adjusted_neighbour_observations(
    spark,
):
    locations = {"A": (0, 0), "near": (0.1, 1000), "far": (-0.2, None)}
    station_rows = [
        (base, "28", None, None, 0, longitude, altitude)
        for base, (longitude, altitude) in locations.items()
    ]
    rows = make_daily_series("tmed", "2024-01-01", [1, None, ..., 1, None])
    rows += make_daily_series("tmed", "2024-01-02", [3.5], "near") + make_daily_series(
        "tmed", "2024-01-02", [20], "far"
    )
    input_dfs = make_df(spark, DIAS, rows), make_df(spark, BASES, station_rows)
    assert to_sorted_tuples(neighbours.fill_missing_temperatures(*input_dfs)) == [
        ("A", day("2024-01-02"), 2, pytest.approx((4 * 10 + 20) / 5)),
        ("A", day("2024-01-03"), 0, None),
    ]


def test_drought_index_rates_driest_of_ten_springs_severe_and_ranks_ties_equally(spark):
    spring_rainfall = [
        (0, 0, 0),
        (0.1, 0.2, 0),
        (0.3, 0, 0),
        *((n, 0, 0) for n in range(1, 8)),
        (9, -1, 9),
    ]
    rows = [
        {"base": "A", "fecha": date(2000 + year_offset, month, 1), "p_mes": rainfall}
        for year_offset, monthly_totals in enumerate(spring_rainfall)
        for month, rainfall in enumerate(monthly_totals, 3)
    ]
    index_rows = to_sorted_tuples(
        drought.drought_index(make_df(spark, MESES, rows)).drop("base", "fecha")
    )
    assert len(index_rows) == 10
    assert index_rows[0] == (3, 0, 10, pytest.approx(-1.595, abs=1e-3), "severe")
    assert (
        index_rows[1]
        == index_rows[2]
        == (3, 0.3, 10, pytest.approx(-0.829, abs=1e-3), "none")
    )


def test_equatorial_station_contributes_to_own_and_four_adjacent_grid_nodes(spark):
    stations_df = make_df(spark, BASES, [("A", "28", None, None, 0, 180)])
    daily_df = make_df(spark, DIAS, make_daily_series("tmax", "2024-01-01", [7, None]))
    nodes = to_sorted_tuples(
        grid.grid_daily_weather(daily_df, stations_df), "lat_index", "lon_index", "tmax"
    )
    expected_indices = [(-1, 720), (0, -719), (0, 719), (0, 720), (1, 720)]
    assert nodes == [(*grid_index, pytest.approx(7)) for grid_index in expected_indices]
