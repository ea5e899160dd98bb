"""Test raw line curation and rollups against hand-computed results."""

from datetime import date

import pytest

from meteolake.operators import curate, provinces, rollups
from meteolake.schemas import BASES, DAILY, DIAS, FORECASTS, MESES, MONTHLY, PREDICCION
from meteolake.sources.provinces import ALIASES, ProvinceLookups
from tests.support import (
    make_lines_df,
    to_records,
    make_df,
    to_sorted_tuples,
    parse_utc,
)


@pytest.fixture
def stations(spark):
    return make_df(spark, BASES, [("A", "28"), ("B", "28"), ("C", "08")])


def test_daily_deduplication_keeps_latest_valid_line_without_merging_fields(
    spark, stations
):
    lines = [
        {"base": "A", "fecha": "2024-01-01", "tmax": "10", "tmin": "1"},
        {"base": "A", "fecha": "2024-01-01", "tmax": "12"},
        {"base": "A", "fecha": "2024-01-01"},
        {"base": "A", "fecha": "2024-01-02", "prec": "Acum"},
        {"base": "A", "fecha": "2024-02-30", "tmax": "1"},
        {"base": "a", "fecha": "2024-01-01", "tmax": "1"},
    ]
    raw_df = make_lines_df(spark, DAILY, lines)
    assert to_sorted_tuples(
        curate.curate_daily(raw_df, stations), "fecha", "tmax", "tmin", "prec"
    ) == [
        (date(2024, 1, 1), 12, None, None),
        (date(2024, 1, 2), None, None, None),
    ]
    rejected_df = curate.get_rejected_history(raw_df, stations, DAILY)
    assert to_sorted_tuples(rejected_df, "base", "reason") == [
        ("A", "bad_date"),
        ("a", "unknown_station"),
    ]


def test_annual_summaries_and_extremes_only_lines_are_skipped_not_rejected(
    spark, stations
):
    lines = [
        {"base": "A", "fecha": "2020-01", "hr": "60"},
        {"base": "A", "fecha": "2020-1", "hr": "70.0"},
        {"base": "A", "fecha": "2020-13", "hr": "65"},
        {"base": "A", "fecha": "2020-2", "ta_max": "19.7(09)"},
    ]
    raw_df = make_lines_df(spark, MONTHLY, lines)
    assert to_sorted_tuples(curate.curate_monthly(raw_df, stations), "fecha", "hr") == [
        (date(2020, 1, 1), 70)
    ]
    assert curate.get_rejected_history(raw_df, stations, MONTHLY).isEmpty()


def test_forecast_deduplication_keeps_earliest_line_per_utc_issue_time(spark):
    key = {"municipio": "28079", "fecha": "2024-04-01"}
    lines = [
        dict(key, elaborado="2024-03-31T03:30:00", uv_max="nodato"),
        dict(key, elaborado="2024-03-31T02:30:00", racha_max="36", estado_cielo="11n"),
        dict(key, elaborado="2024-03-31T03:30:00", racha_max="72", uv_max="3"),
    ]
    curated_df = curate.curate_forecasts(
        make_lines_df(spark, FORECASTS, lines), count_misfits=True
    )
    assert to_sorted_tuples(
        curated_df, "elaborado", "racha_max", "uv_max", curate.INVALID_COUNT_COLUMN
    ) == [(parse_utc("2024-03-31T01:30"), 10, None, 1)]


def test_weekly_rollup_uses_unweighted_daily_mean_across_year_boundary(spark, stations):
    input_columns = ("base", "fecha", "prec", "sol", "tmax", "tmed", "tmin")
    days = [
        ("A", date(2020, 12, 31), 0.09, 5, 14, 10, 6),
        ("B", date(2020, 12, 31), 2.01, 7, 16, 12, 4),
        ("A", date(2021, 1, 1), None, 3, 18, 14, 10),
        ("C", date(2021, 1, 4), 0, None, 9, 5, 1),
    ]
    daily_df = make_df(spark, DIAS, [dict(zip(input_columns, day)) for day in days])
    december_rows = [
        {"base": b, "fecha": date(2020, 12, 1), "hr": v}
        for b, v in (("A", 70), ("B", 81))
    ]
    province_daily_df = rollups.province_daily(
        daily_df, make_df(spark, MESES, december_rows), stations
    )
    stddev_columns = ("tmed_desviacion", "tmin_desviacion")
    output_columns = (
        "provincia",
        "anio",
        "semana",
        "hr",
        *input_columns[2:],
        *stddev_columns,
    )
    assert to_sorted_tuples(
        rollups.province_weekly(province_daily_df), *output_columns
    ) == [
        ("08", 2021, 1, None, 0, None, 9, 5, 1, 0, 0),
        ("28", 2020, 53, 75.5, pytest.approx(1.05), 5, 18, 12.5, 4, 1.5, 3),
    ]


def test_forecast_rollups_aggregate_issues_within_seven_day_horizon(spark):
    measures = ("prob_precipitacion", "temperatura_minima", "racha_max")
    issues = [
        (parse_utc("2024-01-01"), date(2024, 1, 3), "28079", 10, 2, 10),
        (parse_utc("2024-01-02"), date(2024, 1, 3), "28079", 30, 3, None),
        (parse_utc("2024-01-02"), date(2024, 1, 3), "28005", 50, 1, 5),
        (parse_utc("2024-01-02"), date(2024, 1, 9), "28079", 0, 5, None),
        (parse_utc("2024-01-02"), date(2024, 1, 10), "28079", 100, -9, 25),
        (parse_utc("2024-01-02"), date(2024, 1, 4), "08019", None, None, None),
    ]
    rows = [dict(zip(PREDICCION.key + measures, issue)) for issue in issues]
    municipality_df = rollups.municipality_forecast(make_df(spark, PREDICCION, rows))
    assert (30, 3, 10) in to_sorted_tuples(municipality_df, *measures)
    province_df = rollups.province_forecast(municipality_df)
    assert (40, 1, 10) in to_sorted_tuples(province_df, *measures)
    outlook_df = rollups.province_outlook(province_df, date(2024, 1, 3))
    assert to_sorted_tuples(outlook_df, *measures, "tmin_desviacion") == [
        (20, 1, 10, 2)
    ]


def test_builtin_lookups_resolve_spanish_provinces(spark):
    lookups = ProvinceLookups(spark)
    codes = {"Araba/Álava": "01", " a coruña": "15", "Sta. Cruz de Tenerife": "38"}
    codes |= {"València": None, "Vizcaya": None}
    names_df = make_df(spark, "provincia string", [(name,) for name in codes])
    assert (
        dict(
            to_sorted_tuples(provinces.resolve_province_codes(names_df, lookups.keys()))
        )
        == codes
    )

    aliases = [(alias,) for group in ALIASES.values() for alias in group]
    df = make_df(spark, "provincia string", aliases)
    df = provinces.canonicalize_province_names(df, lookups.aliases())
    df = provinces.resolve_province_codes(df, lookups.keys(), "preferred")
    labelled = to_records(provinces.label_provinces(df, lookups.names(), "codigo"))
    assert len(labelled) == len(aliases) and all(row["nombre"] for row in labelled)
