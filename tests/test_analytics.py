"""Test distributed algorithms against brute force, and models against known ground truth."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteolake.analytics import homogeneity, levels, models, neighbours
from meteolake.operators.components import connected_components
from meteolake.operators.sequences import (
    has_hot_key,
    with_row_number_and_next,
    with_previous,
)
from meteolake.queries.registry import all_queries
from meteolake.queries.workspace import Workspace
from meteolake.schemas import BASES, MESES
from tests import brute_force
from tests.support import assert_same_rows, to_records, make_df, to_sorted_tuples


@pytest.fixture
def small_pieces(configured):
    """Use many partitions and tiny Arrow batches so small inputs cross both kinds of boundary."""
    configured({"spark.sql.adaptive.coalescePartitions.enabled": False})
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})


def make_stations_df(spark, coordinates):
    rows = [
        {"id": f"{index:04}", "provincia": "01", "latitud": lat, "longitud": lon}
        for index, (lat, lon) in enumerate(coordinates)
    ]
    return make_df(spark, BASES, rows)


def month(index):
    return date(1980 + index // 12, index % 12 + 1, 1)


@pytest.fixture(scope="module")
def uneven_network():
    """Return coordinates and pairwise distances (km) for a spatially skewed station network.

    A third of the stations share one location. The rest cover a dense cluster, a chain,
    the antimeridian, a pole and scattered remote locations.
    """
    rng = np.random.default_rng(0)
    coordinates = np.vstack(
        [
            np.full((200, 2), [40.0, -3.0]),
            rng.normal([40, -3], 0.02, (200, 2)),
            [(41 + 0.0018 * step, 2) for step in range(60)],
            [(10 + 0.001 * step, 179.9995 * (-1) ** step) for step in range(20)],
            [(90, 15 * step) for step in range(20)],
            rng.uniform([-89, -180], [89, 180], (100, 2)),
        ]
    )
    rng.shuffle(coordinates)
    lat, lon = np.radians(coordinates).T
    unit_vectors = np.column_stack(
        [*np.cos(lat) * [np.cos(lon), np.sin(lon)], np.sin(lat)]
    )
    chords = np.linalg.norm(unit_vectors[:, None] - unit_vectors, axis=2)
    return coordinates.tolist(), 2 * 6371 * np.arcsin(np.minimum(chords / 2, 1))


def test_nearest_stations_match_brute_force_on_skewed_network(spark, uneven_network):
    coordinates, distances = uneven_network
    expected = []
    for station, km in enumerate(distances):
        others = [
            other for other in km.round(6).argsort(kind="stable") if other != station
        ]
        expected += [
            dict(
                id=f"{station:04}",
                neighbour_no=n,
                neighbour_id=f"{other:04}",
                distance_km=km[other],
            )
            for n, other in enumerate(others[:5], 1)
        ]
    assert_same_rows(
        neighbours.nearest_stations(make_stations_df(spark, coordinates)), expected
    )


def test_nearest_stations_handles_sparse_global_network(spark):
    nearest_df = neighbours.nearest_stations(
        make_stations_df(spark, [(0, 0), (0, 180), (-90, 0), (None, 1)])
    )
    assert [(a[-1], b[-1]) for a, _, b, _ in to_sorted_tuples(nearest_df)] == list(
        zip("001122", "212001")
    )


def test_sites_match_transitive_closure_of_nearby_stations(spark, uneven_network):
    coordinates, distances = uneven_network
    reachable = (distances <= 0.3).astype(float)
    for _ in range(10):
        reachable = np.sign(reachable @ reachable)
    expected = [
        (f"{station:04}", f"{row.argmax():04}", row.sum())
        for station, row in enumerate(reachable)
    ]
    assert (
        to_sorted_tuples(neighbours.station_sites(make_stations_df(spark, coordinates)))
        == expected
    )


def test_connected_components_handles_long_chains_and_star_graph(spark):
    edges = [(node, node + 2) for node in range(100_000)] + [
        (-1, -n) for n in range(2, 501)
    ]
    labels_df = connected_components(make_df(spark, "a long, b long", edges))
    components_df = labels_df.groupBy("component").agg(
        F.min("node").alias("least"), F.count("*").alias("n")
    )
    assert to_sorted_tuples(components_df, "least", "n") == [
        (-500, 500),
        (0, 50_001),
        (1, 50_001),
    ]


@pytest.mark.parametrize("split_keys", [False, True])
def test_with_previous_handles_skewed_keys(spark, small_pieces, split_keys):
    rows = [("hot", seq, seq * seq) for seq in range(300)] + [
        (str(key), 0, 0) for key in range(100)
    ]
    df = make_df(spark, "key string, at int, value int", rows + [rows[7]] * 200)
    lagged_df = with_previous(df, ["key"], "at", ["value"], split_keys)
    expected = sorted(
        (key, seq, (seq - 1) ** 2 if seq else None) for key, seq, _ in rows
    )
    assert to_sorted_tuples(lagged_df.select("key", "at", "previous.value")) == expected
    assert has_hot_key(df, ["key"], limit=400) and not has_hot_key(
        df, ["key"], limit=600
    )


@pytest.mark.parametrize("split_keys", [False, True])
def test_with_row_number_and_next_handles_skewed_keys(spark, small_pieces, split_keys):
    sizes = {"alone": 1, "hot": 500, "small": 7}
    expected = [
        (
            key,
            3 * row_number,
            row_number,
            3 * row_number + 3 if row_number < size else None,
        )
        for key, size in sizes.items()
        for row_number in range(1, size + 1)
    ]
    df = make_df(spark, "key string, at int", reversed(expected)).repartition(3)
    numbered_df = with_row_number_and_next(df, ["key"], "at", split_keys)
    assert to_sorted_tuples(numbered_df, "key", "at", "place", "next") == expected


def test_levels_match_direct_fit_for_chained_and_disconnected_series(
    spark, small_pieces
):
    rng = np.random.default_rng(1)
    spans = [(start, start + 4) for start in range(0, 60, 3)]
    spans += [(0, 30), (80, 90), (85, 95), (99, 101)]
    readings = [
        (f"{station:04}", month(index), float(10 + station % 7 + rng.normal()))
        for station, span in enumerate(spans)
        for index in range(*span)
    ]
    monthly_df = make_df(spark, "base string, fecha date, tm_mes double", readings)
    adjusted_df = levels.adjusted_province_series(
        monthly_df, make_stations_df(spark, [(0, 0)] * len(spans))
    )
    assert_same_rows(
        adjusted_df.drop("provincia"),
        brute_force.fit_month_levels(readings),
        tolerance=1e-7,
    )


def test_homogenization_detects_injected_breakpoints_at_correct_stations(spark):
    rng = np.random.default_rng(2)
    months = np.arange(360)
    climate = (
        14 + 8 * np.sin(months * np.pi / 6) + months / 300 + rng.normal(0, 1.3, 360)
    )
    series = climate + rng.normal(0, 0.25, (9, 360)) + rng.normal(0, 2, (9, 1))
    shifts = {("0000", 100): 1.0, ("0000", 250): -0.7, ("0004", 180): -1.2}
    for (station, start), magnitude in shifts.items():
        series[int(station), start:] += magnitude
    rows = [
        {
            "base": f"{station:04}",
            "fecha": month(index),
            "tm_mes": series[station, index],
        }
        for station in range(9)
        for index in range(60 * (station == 8), 360)
    ]
    stations_df = make_stations_df(
        spark, [(40 + station / 10, -3) for station in range(9)]
    )
    monthly_df = make_df(spark, MESES, rows)
    adjusted = to_records(
        homogeneity.homogenize_station_series(monthly_df, stations_df)
    )
    breaks = sorted((row["base"], row["fecha"]) for row in adjusted if row["is_break"])
    assert [station for station, _ in breaks] == [station for station, _ in shifts]
    assert all(
        abs((day - month(index)).days) < 100
        for (_, day), (_, index) in zip(breaks, shifts)
    )
    initial_adjustments = {
        row["base"]: row["adjustment"] for row in adjusted if row["fecha"] == month(0)
    }
    assert (initial_adjustments["0000"], initial_adjustments["0004"]) == pytest.approx(
        (0.3, -1.2), abs=0.15
    )


def test_homogenization_uses_overlapping_series_regardless_of_distance(spark):
    rng = np.random.default_rng(4)
    series = rng.normal(14, 2, 420) + rng.normal(0, 0.2, (13, 420))
    series[0, 300:] += 1
    spans = [range(240, 420), *[range(180)] * 8, *[range(240, 400)] * 4]
    rows = [
        {
            "base": f"{station:04}",
            "fecha": month(index),
            "tm_mes": series[station, index],
        }
        for station, span in enumerate(spans)
        for index in span
    ]
    stations_df = make_stations_df(
        spark, [(40 + station / 10, -3) for station in range(13)]
    )
    adjusted_df = homogeneity.homogenize_station_series(
        make_df(spark, MESES, rows), stations_df
    )
    flags = [
        flag
        for _, flag in to_sorted_tuples(
            adjusted_df.where("base = '0000'"), "fecha", "is_break"
        )
    ]
    assert flags == [False] * 60 + [True] + [False] * 99 + [None] * 20


def test_temperature_model_learns_large_offsets_and_ignores_invalid_readings(spark):
    stations_df = make_df(
        spark, "id string, altitud double", [(base, 0) for base in "ABCDE"]
    )
    days = [("A", 20, -20)] * 3 + [("B", 20, 9999), *((base, 20, 21) for base in "CDE")]
    training_df = make_df(
        spark, "base string, raw_forecast double, observed double", days
    )
    offsets = dict(
        to_sorted_tuples(models.fit_temperature_offsets(training_df, stations_df))
    )
    assert offsets == {"A": -40, "B": 1, "C": 1, "D": 1, "E": 1}


def test_queries_store_their_reports(spark, small_dir, tmp_path):
    def run_query(name):
        return (
            all_queries()[name](spark, small_dir, str(tmp_path)).toArrow().to_pandas()
        )

    temperatures = run_query("learn_temperature_correction")
    rain = run_query("learn_rain_probability")
    checks = run_query("check_constraints")
    _ = run_query("read_raw_stations")
    reports = Workspace(spark, str(tmp_path)).reports()
    error = (temperatures.predicted - temperatures.observed).abs().mean()
    assert reports["temperature_errors"]["predicted"] == pytest.approx(error)
    error = ((rain.predicted - rain.wet) ** 2).mean()
    assert reports["rain_errors"]["predicted"] == pytest.approx(error)
    assert (
        reports["verdicts"]
        == checks.groupby("table_name").n_violations.max().eq(0).to_dict()
    )
    assert reports["unreadable_lines"] == {"BASES": 0}


def test_station_without_training_data_gets_altitude_based_offset(spark):
    altitudes = {"low": 0, "mid": 1000, "new": 2000, "unknown": None}
    stations_df = make_df(spark, "id string, altitud double", altitudes.items())
    schema = "base string, raw_forecast double, observed double"
    training_df = make_df(spark, schema, [("low", 20, 22), ("mid", 20, 16)])
    offsets = dict(
        to_sorted_tuples(models.fit_temperature_offsets(training_df, stations_df))
    )
    assert offsets == {"low": 2, "mid": -4, "new": -10, "unknown": -1}


def test_rain_calibration_uses_clamped_raw_probability_until_trained(spark):
    schema = "raw_probability double, wet int"
    forecast_df = make_df(spark, schema, [(0.6, 0), (7.0, 0)])
    untrained_model = models.fit_rain_calibration(make_df(spark, schema, []))
    assert to_sorted_tuples(untrained_model.transform(forecast_df), "predicted") == [
        (0.6,),
        (1.0,),
    ]
    mostly_dry_df = make_df(spark, schema, [(0.6, 0)] * 80 + [(0.6, 1)] * 20)
    trained_model = models.fit_rain_calibration(mostly_dry_df)
    assert trained_model.transform(forecast_df).first().predicted == pytest.approx(
        0.2, abs=0.03
    )


def test_climate_clusters_are_independent_of_row_order_and_partitioning(spark):
    rng = np.random.default_rng(3)
    rows = [
        (str(n), rng.normal(n % 5 * 4), 15.0, rng.normal(500, 99)) for n in range(100)
    ]
    schema = "base string, mean_temp double, temp_range double, annual_rain double"
    first, second = (
        to_sorted_tuples(
            models.cluster_station_climates(
                make_df(spark, schema, input_rows).repartition(n)
            )
        )
        for input_rows, n in ((rows, 1), (rows[::-1], 7))
    )
    assert first == second and {row[-1] for row in first} == set(range(5))
