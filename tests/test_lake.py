"""Test raw lake ingestion and reads. Payloads and malformed lines are synthetic."""

import gzip
import json
from datetime import date
from pathlib import Path

import pytest

from meteolake.analytics.forecasts import outlook_replay
from meteolake.operators.curate import curate_forecasts
from meteolake.operators.incremental import ReadFilter
from meteolake.plans import repair
from meteolake.schemas import DAILY, FORECASTS, STATIONS
from meteolake.sources import catalog, nested
from meteolake.sources.captures import API_RESPONSES, FORECAST_DOCS
from tests.support import make_capture_df, make_df, to_sorted_tuples, parse_utc

FORECAST_XML = """<r><elaborado>2024-01-02T08:00:00</elaborado><prediccion>
<dia fecha="2024-01-04"><uv_max>12</uv_max></dia>
<dia fecha="2024-01-03"><prob_precipitacion/><prob_precipitacion>5</prob_precipitacion>
<prob_precipitacion>40</prob_precipitacion><estado_cielo/><estado_cielo>12</estado_cielo>
<viento><velocidad/></viento><viento><velocidad>5</velocidad></viento>
<viento><velocidad>25</velocidad></viento><!-- <racha_max>99</racha_max> -->
<racha_max>36</racha_max>
<temperatura><maxima>12</maxima><minima>3</minima></temperatura><uv_max>nodato</uv_max></dia>
</prediccion></r>"""


def put(lake, path, text):
    file = Path(lake.root.path, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(gzip.compress(text.encode()))
    return file


def read_landed_records(lake, pattern):
    files = sorted(Path(lake.root.path).glob(f"{pattern}/*.json.gz"))
    texts = (gzip.decompress(file.read_bytes()) for file in files)
    return [json.loads(line) for text in texts for line in text.splitlines()]


def make_response(first_year, last_year, body):
    request = {
        "dataset": "DIA",
        "base": "0076",
        "first_year": first_year,
        "last_year": last_year,
    }
    return dict(request, url="https://example.invalid/daily", body=json.dumps(body))


@pytest.fixture
def foreign_lake(lake):
    lines = [
        '{"fecha": "2020-01-01", "prec": 1.50}',
        '{"fecha": "2020-01-02", "prec": "Ip", "presMax": 1000.5}',
        '{"fecha": "2020-01-0',
        "/* https://example.invalid/daily */",
    ]
    put(lake, "DIA/base=0076/year=2020/data.json.gz", "\n".join(lines))
    put(lake, "DIA/base=0076/year=1972.txt.gz", "[]")
    return lake


def test_read_filter_prunes_partitions_by_year_and_issue_date(foreign_lake):
    put(foreign_lake, "DIA/base=0076/year=2019/data.json.gz", "").write_text(
        "not gzip at all"
    )
    history_df = foreign_lake.lines(DAILY, ReadFilter(years=[2020, 2021]))
    assert history_df.count() == 2 and len(history_df.inputFiles()) == 1
    assert foreign_lake.lines(DAILY, ReadFilter(years=[2021])).isEmpty()
    for day in "123":
        issue_path = f"PREDICCION/elaborado=2024-01-0{day}T00:00:00"
        put(foreign_lake, f"{issue_path}/provincia=01/data.json.gz", "{}")
    forecasts_df = foreign_lake.lines(FORECASTS, ReadFilter(cutoff=date(2024, 1, 2)))
    assert forecasts_df.count() == 1 and len(forecasts_df.inputFiles()) == 2


def test_keys_beyond_view_column_limit_are_catalogued_and_queryable(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(catalog, "VIEW_COLUMNS", 20)
    put(lake, "BASES/data.json.gz", json.dumps({f"k{n}": n for n in range(10_001)}))
    assert catalog.discover_columns(lake.text([STATIONS])).count() == 10_001
    statement = f"SELECT k0, nombre, {catalog.OTHER_FIELDS}.k9999 FROM raw_bases"
    assert to_sorted_tuples(catalog.query_lake(lake, statement)) == [(0, None, "9999")]


def test_flatten_nested_handles_deep_json_and_skips_truncated_json(spark):
    nested_json = '[{"a":' * 25_000 + "1.50" + "}]" * 25_000
    bodies_df = make_df(
        spark, "id int, body string", [(1, nested_json), (2, nested_json[:-1])]
    )
    flattened_df = nested.flatten_nested(bodies_df, "id", "body")
    assert to_sorted_tuples(flattened_df) == [(1, "_".join("0a" * 25_000), "1.50")]


def test_discovered_datasets_are_queryable_by_name(spark, foreign_lake):
    text_df = foreign_lake.text([DAILY, FORECASTS])
    assert catalog.register_datasets(
        text_df, catalog.discover_columns(text_df), "seen_"
    ) == ["seen_dia"]
    result_df = spark.sql(
        "SELECT base, year, prec, presmax FROM seen_dia WHERE presmax > 0"
    )
    assert to_sorted_tuples(result_df) == [("0076", "2020", "Ip", 1000.5)]


def test_salvage_prefers_intact_then_repaired_then_truncated_documents(
    spark, warehouse
):
    truncated = FORECAST_XML[: FORECAST_XML.index("<temperatura>")]
    repaired = FORECAST_XML.replace("<r>", "<r>&")
    bodies = zip(
        "AAABBC", (truncated, repaired, FORECAST_XML, truncated, repaired, truncated)
    )
    docs_df = make_capture_df(
        spark, FORECAST_DOCS, [{"municipio": m, "body": b} for m, b in bodies]
    )
    repair.load_documents(warehouse, {"docs": docs_df}, salvage=True)
    forecasts_df = warehouse.read(repair.FORECASTS_WITH_PROVENANCE).filter(
        "fecha = '2024-01-03'"
    )
    assert to_sorted_tuples(
        forecasts_df, "municipio", "origin", "doc_id", "temperatura_maxima"
    ) == [
        ("A", "intact", 2, 12),
        ("B", "repaired", 4, 12),
        ("C", "cut", 5, None),
    ]
