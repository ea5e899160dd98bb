"""Test lakes with many per-station folders. All records and edge-case bytes are synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F

from meteolake.operators.incremental import ReadFilter
from meteolake.schemas import DAILY
from meteolake.sources.captures import API_RESPONSES
from meteolake.sources.folders import ArrowFileStore
from tests.support import to_sorted_tuples
from tests.test_lake import put


def test_arrow_listing_and_reads_match_native_spark(lake, monkeypatch):
    long_text = "x" * (2**16 + 2) + "\r\ny"
    texts = ["", "\n", "a", "\ufeffa\r\nb\rc\n\nd\n", "a\u2028b\x0bc", long_text]
    for n, text in enumerate(texts * 2):
        put(lake, f"DIA/base={n} %41+/year={2020 + n % 2}/data.json.gz", text)
    for name in ("_a.json.gz", ".b.json.gz", "_temporary/c.json.gz", "d.txt.gz"):
        put(lake, f"DIA/base=A/year=2020/{name}", "{}")
    put(lake, "DIA/base=B/year=2020/data.json.gz", "").write_bytes(
        gzip.compress(b"\xff\n") * 2
    )
    put(lake, "DIA/base=C/year=2020/data.json.gz", "").write_bytes(b"")

    def read_contents():
        scans = (
            lake.text([DAILY], ReadFilter(years=years))
            for years in (None, [2020], [1999])
        )
        lines = [
            to_sorted_tuples(scan.withColumn("line", F.md5("line"))) for scan in scans
        ]
        return to_sorted_tuples(lake.files([DAILY])), lines

    assert not any("/DIA/" in file for file in lake.read(DAILY).inputFiles())
    arrow_contents = read_contents()
    monkeypatch.setattr(ArrowFileStore, "under", lambda root: None)
    assert arrow_contents == read_contents()
