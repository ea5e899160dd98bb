"""Tests for table merge operations and read consistency after failed writes."""

from dataclasses import replace
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meteolake.functions.rows import arrival
from meteolake.operators.merge import KeyViolationError, insert_new, upsert_replace
from meteolake.schemas import ARRIVAL, TableSpec, parse_ddl
from meteolake.sources.warehouse import Warehouse
from tests.support import make_df, to_sorted_tuples

READINGS_SPEC = TableSpec(
    "readings", ("fecha",), parse_ddl("fecha date, value int"), lambda: F.year("fecha")
)
A = date(2022, 1, 1)
B = date(2023, 1, 1)
C = date(2023, 1, 2)
D = date(2024, 1, 1)


@pytest.fixture
def batch(spark):
    return lambda *rows: make_df(spark, READINGS_SPEC, rows)


@pytest.fixture
def table(warehouse, batch):
    table = warehouse.table(READINGS_SPEC)
    table.upsert(batch((A, 1), (B, 2), (C, 3)))
    return table


def test_upsert_replace_and_insert_new_on_dataframes(batch):
    target_df = batch((A, 1), (B, 2))
    source_df = batch((B, None), (C, 3))
    assert to_sorted_tuples(upsert_replace(target_df, source_df, ["fecha"])) == [
        (A, 1),
        (B, None),
        (C, 3),
    ]
    assert to_sorted_tuples(
        insert_new(target_df, source_df.union(source_df), ["fecha"])
    ) == [(A, 1), (B, 2), (C, 3)]
    assert insert_new(target_df, source_df, []).count() == 4


def test_unwritten_table_reads_as_empty_with_schema(warehouse):
    df = warehouse.read(READINGS_SPEC)
    assert df.isEmpty() and df.dtypes == list(READINGS_SPEC.types.items())


def test_upsert_replaces_whole_rows_in_affected_partitions_only(table, batch):
    before = table.snapshot()
    table.upsert(batch((B, None), (D, 4)))
    assert to_sorted_tuples(table.read()) == [(A, 1), (B, None), (C, 3), (D, 4)]
    assert table.snapshot().changed_since(before) == {"2023", "2024"}
    assert to_sorted_tuples(table.read(at=before)) == [(A, 1), (B, 2), (C, 3)]


def test_upsert_skips_unchanged_rows(table, batch):
    before = table.snapshot()
    original_files = set(table.read().inputFiles())
    assert (
        table.upsert(batch((A, 1), (B, 2))).n_rows == 0 and table.snapshot() == before
    )
    assert table.upsert(batch((B, 2), (date(2023, 1, 3), 5))).n_rows == 1
    assert original_files < set(table.read().inputFiles())


def test_upsert_rewrites_only_affected_file_in_partition(warehouse, batch, configured):
    configured({"spark.sql.files.maxRecordsPerFile": 3})
    table = warehouse.table(READINGS_SPEC)
    values_by_date = {date(2023, month, 1): month for month in range(1, 13)}
    table.upsert(batch(*values_by_date.items()))
    for corrected_date in (B, date(2023, 12, 1)):
        before, values_by_date[corrected_date] = table.snapshot(), 0
        table.upsert(batch((corrected_date, 0)))
        after = table.snapshot()
        assert (
            table.only_in(after, before).count()
            == table.only_in(before, after).count()
            == 3
        )
        assert to_sorted_tuples(table.read()) == list(values_by_date.items())
    assert not table.unused_folders()


def test_patch_deletes_keys_without_replacement_rows(table, batch):
    table.patch(batch((A, 0), (B, 0), (D, 0)).select("fecha"), batch((B, 7)))
    assert (
        to_sorted_tuples(table.read()) == [(B, 7), (C, 3)]
        and "2022" not in table.snapshot().writes
    )


@pytest.mark.parametrize("rows", [[(D, 1), (D, 2)], [(None, 1)]])
def test_upsert_rejects_duplicate_or_null_keys_before_writing(table, batch, rows):
    with pytest.raises(KeyViolationError):
        table.upsert(batch(*rows))
    assert table.snapshot().version == 1 and not table.unused_folders()


def test_insert_new_preserves_existing_rows_and_files(table, batch):
    original_files = set(table.read().inputFiles())
    assert table.insert_new(batch((B, None), (D, 5), (D, 4))).n_rows == 1
    assert to_sorted_tuples(table.read()) == [(A, 1), (B, 2), (C, 3), (D, 4)]
    assert original_files < set(table.read().inputFiles())
    assert table.insert_new(batch((D, 9))).n_rows == 0
    assert table.snapshot().version == 2


def test_insert_new_appends_all_rows_when_table_has_no_key(warehouse, batch):
    table = warehouse.table(replace(READINGS_SPEC, key=()))
    for _ in range(2):
        table.insert_new(batch((A, 1), (A, 1)))
    assert table.read().count() == 4


def test_overwrite_with_duplicate_keys_is_not_committed(table, batch):
    with pytest.raises(KeyViolationError):
        table.overwrite(batch((D, 1), (D, 2)))
    assert to_sorted_tuples(table.read()) == [(A, 1), (B, 2), (C, 3)]
    assert [folder.rsplit("/", 1)[1] for folder in table.unused_folders()] == [
        "part=2024"
    ]


def test_overwrite_with_empty_batch_clears_partition(table, batch):
    table.overwrite(batch(), partitions={"2023"})
    assert to_sorted_tuples(table.read()) == [(A, 1)]


def test_concurrent_writer_with_stale_snapshot_fails(
    warehouse, table, batch, monkeypatch
):
    stale_writer = warehouse.table(READINGS_SPEC)
    stale_snapshot = table.snapshot()
    monkeypatch.setattr(stale_writer, "snapshot", lambda: stale_snapshot)
    table.upsert(batch((A, 7)))
    with pytest.raises(FileExistsError):
        stale_writer.upsert(batch((D, 4)))
    assert to_sorted_tuples(table.read()) == [(A, 7), (B, 2), (C, 3)]


def test_merge_by_arrival_rewrites_only_partitions_with_superseded_rows(
    warehouse, batch
):
    table = warehouse.table(replace(READINGS_SPEC, keeps_arrival=True))

    def merge_rows(*rows):
        arrival_col = arrival(F.timestamp_seconds("value"), F.lit(0))
        return table.merge(
            batch(*rows).withColumn(ARRIVAL, arrival_col), "newest"
        ).n_rows

    merge_rows((A, 5), (B, 5))
    writes_before = table.snapshot().writes
    assert [merge_rows((A, 6), (B, 4), (C, 1)) for _ in range(2)] == [2, 0]
    assert to_sorted_tuples(table.read()) == [(A, 6), (B, 5), (C, 1)]
    writes_after = table.snapshot().writes
    assert (
        writes_before["2023"][0] in writes_after["2023"]
        and writes_before["2022"][0] not in writes_after["2022"]
    )


def test_redelivered_row_takes_precedence_over_earlier_arrivals(warehouse, batch):
    table = warehouse.table(replace(READINGS_SPEC, keeps_arrival=True))

    def make_batch_at(epoch_seconds, value):
        arrival_ts = F.timestamp_seconds(F.lit(epoch_seconds))
        return batch((A, value)).withColumn(ARRIVAL, arrival(arrival_ts, F.lit(0)))

    table.upsert(make_batch_at(1, 5))
    table.upsert(make_batch_at(3, 5))
    table.merge(make_batch_at(2, 9), "newest")
    assert to_sorted_tuples(table.read()) == [(A, 5)]


def test_compaction_merges_small_files_and_preserves_rows(table, batch):
    table.upsert(batch((B, 9)))
    assert list(table.compact(max_writes=1).writes) == ["2023"]
    assert to_sorted_tuples(table.read()) == [(A, 1), (B, 9), (C, 3)]
    assert len(table.read().inputFiles()) == 2


BATCHES = st.dictionaries(st.sampled_from([A, B, C, D]), st.none() | st.integers(0, 9))


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(st.tuples(st.booleans(), BATCHES), min_size=3, max_size=4))
def test_merge_sequence_matches_dict_model(spark, tmp_path_factory, merges):
    table = Warehouse(spark, str(tmp_path_factory.mktemp("merges"))).table(
        READINGS_SPEC
    )
    expected = {}
    for is_upsert, rows in merges:
        (table.upsert if is_upsert else table.insert_new)(
            make_df(spark, READINGS_SPEC, rows.items())
        )
        expected = expected | rows if is_upsert else rows | expected
    assert to_sorted_tuples(table.read()) == sorted(expected.items())


def test_file_rewrites_preserve_provenance_from_other_loads(warehouse, batch):
    provenance_types = parse_ddl("source string")
    plain_table = warehouse.table(replace(READINGS_SPEC, provenance=provenance_types))
    provenance_table = warehouse.table(
        replace(READINGS_SPEC, types={**READINGS_SPEC.types, **provenance_types})
    )
    provenance_table.upsert(
        batch((B, 1), (C, 2)).withColumn("source", F.lit("archive"))
    )
    plain_table.upsert(batch((C, 3)))
    assert plain_table.compact(max_writes=1).n_rows == 2
    assert to_sorted_tuples(provenance_table.read()) == [
        (B, 1, "archive"),
        (C, 3, None),
    ]
    assert to_sorted_tuples(plain_table.read()) == [(B, 1), (C, 3)]
