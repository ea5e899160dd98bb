"""Test streaming jobs with late, duplicate and replayed batches."""

import pytest

from meteolake.schemas import (
    BASES,
    DAILY,
    DIAS,
    MONTHLY,
    MUN_PREDICCION,
    PREDICCION,
    PROV_SEMANAS,
)
from meteolake.sources.captures import (
    API_RESPONSES,
    DAILY_RECORDS,
    FORECAST_DOCS,
    FORECAST_RECORDS,
    MONTHLY_RECORDS,
)
from meteolake.streaming import forecasts, health, history
from meteolake.streaming.inbox import run_available_now, read_inbox
from tests.odd_captures import write_capture
from tests.support import make_df, to_sorted_tuples, parse_utc
from tests.test_lake import FORECAST_XML


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that writes rows to a new file in a table's inbox and returns its stream."""

    def write_to_inbox(capture, *rows):
        inbox = tmp_path / capture.name
        folder = inbox / str(len(list(inbox.glob("*"))))
        folder.mkdir(parents=True)
        write_capture(folder, capture, rows)
        return read_inbox(spark, capture, str(inbox))

    return write_to_inbox


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "progress")


def make_line(line_id, landing_day, **fields):
    return dict(
        fields, line_id=line_id, landed_at=parse_utc(f"2024-03-{landing_day:02}")
    )


def make_forecast_line(line_id, landing_day, issued_at, **measures):
    key = {
        "elaborado": f"2024-03-{issued_at}",
        "fecha": "2024-03-25",
        "municipio": "28079",
    }
    return make_line(
        line_id, landing_day, **key, **(measures or {"uv_max": str(line_id)})
    )


def test_corrections_lower_weekly_max_and_are_not_overwritten_by_late_data(
    spark, warehouse, land, progress
):
    warehouse.table(BASES).upsert(make_df(spark, BASES, [("A", "28")]))
    key = {"base": "A", "fecha": "2024-01-01"}
    january_line = make_line(1, 1, base="A", fecha="2024-1", hr="70")
    batches = [
        ([make_line(2, 2, **key, tmax="40")], [], (40, None)),
        (
            [make_line(3, 3, **key, tmax="14"), make_line(4, 3, base="B")],
            [],
            (14, None),
        ),
        (
            [make_line(1, 1, **key, tmax="99"), make_line(4, 3, base="B")],
            [january_line],
            (14, 70),
        ),
    ]
    for daily_lines, monthly_lines, expected in batches:
        streams = {
            DAILY: land(DAILY_RECORDS, *daily_lines),
            MONTHLY: land(MONTHLY_RECORDS, *monthly_lines),
        }
        run_available_now(history.stream_history(streams, warehouse), progress)
        assert to_sorted_tuples(warehouse.read(PROV_SEMANAS), "tmax", "hr") == [
            expected
        ]
    version = warehouse.table(DIAS).snapshot().version
    run_available_now(history.stream_history(streams, warehouse), progress)
    assert warehouse.table(DIAS).snapshot().version == version
    assert warehouse.quarantined("dias").count() == 1


@pytest.mark.parametrize("days_per_batch", [1, 3])
def test_late_data_handling_is_independent_of_batching_and_replays(
    warehouse, land, progress, days_per_batch
):
    lines_by_day = [
        [
            make_forecast_line(1, 20, "20T08:00:00"),
            make_forecast_line(2, 20, "01T08:00:00"),
        ],
        [
            make_forecast_line(3, 21, "10T00:00:00"),
            make_forecast_line(4, 21, "10T00:00:01"),
        ],
        [
            make_forecast_line(5, 22, "20T08:00:00"),
            make_forecast_line(6, 22, "22T08:00:00"),
        ],
    ]
    for start in range(0, len(lines_by_day), days_per_batch):
        stream = land(
            FORECAST_RECORDS, *sum(lines_by_day[start : start + days_per_batch], [])
        )
        run_available_now(forecasts.stream_forecasts(stream, warehouse), progress)
    run_available_now(forecasts.stream_forecasts(stream, warehouse), progress + "-lost")
    assert to_sorted_tuples(warehouse.read(PREDICCION), "uv_max") == [
        (1,),
        (2,),
        (4,),
        (6,),
    ]
    assert to_sorted_tuples(
        warehouse.quarantined("prediccion"), "source_id", "reason"
    ) == [(3, "too_late")]


def test_forecast_backlog_is_committed_in_batches_of_whole_landing_days(
    warehouse, land, progress
):
    lines = [make_forecast_line(n, 20 + n // 2, f"{15 + n}T08:00:00") for n in range(4)]
    stream = land(FORECAST_RECORDS, *lines)
    run_available_now(
        forecasts.stream_forecasts(stream, warehouse, batch_lines=1), progress
    )
    table = warehouse.table(PREDICCION)
    assert [table.read(at=table.snapshot(version)).count() for version in (1, 2)] == [
        2,
        4,
    ]


def test_document_backlog_results_are_queryable_after_each_micro_batch(
    spark, warehouse, land, progress, tmp_path, monkeypatch
):
    for n, municipality in enumerate(("01001", "02001")):
        metadata = {
            "doc_id": n,
            "fetched_at": parse_utc("2024-01-02"),
            "municipio": municipality,
        }
        land(FORECAST_DOCS, dict(metadata, body=FORECAST_XML))
    original_merge = forecasts.merge_forecast_lines
    row_counts = []

    def spy_merge(*args):
        original_merge(*args)
        row_counts.append(spark.table("prov_prediccion").count())

    monkeypatch.setattr(forecasts, "merge_forecast_lines", spy_merge)
    stream = read_inbox(
        spark, FORECAST_DOCS, str(tmp_path / FORECAST_DOCS.name), batch_bytes=1
    )
    run_available_now(forecasts.stream_forecast_documents(stream, warehouse), progress)
    assert row_counts == [2, 4]


def test_out_of_order_older_line_replaces_newer_line_for_same_issue(
    warehouse, land, progress
):
    batches = [
        (
            [
                make_forecast_line(1, 1, "19T08:00:00"),
                make_forecast_line(3, 3, "20T08:00:00"),
            ],
            (3, None),
        ),
        ([make_forecast_line(2, 2, "20T08:00:00", racha_max="36")], (1, 10)),
    ]
    for lines, expected in batches:
        writer = forecasts.stream_municipality_forecast(
            land(FORECAST_RECORDS, *lines), warehouse
        )
        run_available_now(writer, progress)
        assert to_sorted_tuples(
            warehouse.read(MUN_PREDICCION), "uv_max", "racha_max"
        ) == [expected]


def test_collection_health_deduplicates_responses_across_batches(
    warehouse, land, progress
):
    metadata = {"dataset": "DIA", "fetched_at": parse_utc("2024-03-31T10:59:59")}
    ok_response = dict(metadata, response_id=1, body="[{}, {}]")
    for responses in (
        [ok_response],
        [ok_response, dict(metadata, response_id=2, body='{"estado": 429}')],
    ):
        run_available_now(
            health.stream_collection_health(land(API_RESPONSES, *responses), warehouse),
            progress,
        )
    assert to_sorted_tuples(warehouse.read(health.COLLECTION_HEALTH)) == [
        ("DIA", parse_utc("2024-03-31T10:00"), 1, 0, 1, 0, 2)
    ]
