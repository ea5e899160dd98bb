import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meteolake.llm import queries
from meteolake.llm.sharding import assign_shards, equal_weights, rendezvous_shard
from tests.llm.support import make_documents_df, make_edge_case_rows, sort_rows, values
from tests.support import get_executed_plan


def count_shard_moves(spark, old_weights, new_weights):
    shard_columns = (
        rendezvous_shard("id", w).alias(n)
        for n, w in (("a", old_weights), ("b", new_weights))
    )
    return Counter(values(spark.range(40_000), *shard_columns))


def assert_contiguous_slots(sharded_df):
    assignments = values(sharded_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert assignments == sort_rows(
        (shard, slot) for shard, n in shard_sizes.items() for slot in range(n)
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {0: 1, 1: 2, 5: 5}
    for (shard, _), n in count_shard_moves(spark, weights, weights).items():
        assert n / 40_000 == pytest.approx(weights[shard] / 8, abs=0.01)


def test_adding_a_shard_moves_only_its_share_of_rows(spark):
    move_counts = {
        k: n
        for k, n in count_shard_moves(spark, *map(equal_weights, (8, 9))).items()
        if k[0] != k[1]
    }
    assert {new_shard for _, new_shard in move_counts} == {8}
    assert sum(move_counts.values()) / 40_000 == pytest.approx(1 / 9, abs=0.01)


def test_removing_or_upweighting_a_shard_only_moves_rows_from_or_to_it(spark):
    assert {
        old
        for old, new in count_shard_moves(spark, equal_weights(3), {0: 1, 2: 1})
        if old != new
    } == {1}
    assert {
        new
        for old, new in count_shard_moves(spark, equal_weights(3), {0: 1, 1: 3, 2: 1})
        if old != new
    } == {1}


def test_edge_case_rows_get_contiguous_slots_independent_of_partitioning(spark):
    rows = make_edge_case_rows() + [(7, str(n)) for n in range(50)]
    sharded_dfs = [
        assign_shards(
            make_documents_df(spark, rows, n), equal_weights(3), then_by=["text"]
        )
        for n in (1, 5)
    ]
    assert_contiguous_slots(sharded_dfs[0])
    columns = "doc_id", "text", "shard", "slot"
    assert values(sharded_dfs[0], *columns) == values(sharded_dfs[1], *columns)
    assert values(sharded_dfs[0], "doc_id", "text", "bucket") == sort_rows(
        (*r, "given") for r in rows
    )


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert assign_shards(make_documents_df(spark, []), equal_weights(2)).count() == 0
    for weights in ({}, {0: 0}, {0: float("nan")}):
        with pytest.raises(ValueError):
            rendezvous_shard("doc_id", weights)


def test_query_assigns_valid_shards_without_python_udfs(spark, corpus_dir, corpus):
    sharded_df = queries.rendezvous_shards(spark, corpus_dir)
    expected = [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode())) for i, text in corpus
    ]
    assert values(sharded_df, "doc_id", "size", "text_crc32") == sort_rows(expected)
    assert all(
        new in (old, 8) and old < 8
        for old, new in values(sharded_df, "shard", "grown_shard")
    )
    assert_contiguous_slots(sharded_df)
    assert "Python" not in get_executed_plan(sharded_df)


def test_skewed_key_is_split_across_partitions_without_changing_slots(
    spark, configured
):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": False})
    configured({"spark.sql.shuffle.partitions": 32})
    rows = [(n if n % 3 else None, "") for n in range(6_000)]
    documents_df = make_documents_df(spark, rows)
    weights = equal_weights(4)
    unsplit_df, split_df = (
        assign_shards(documents_df, weights, hot_rows=threshold)
        for threshold in (5_000, 1_000)
    )
    assert split_df.dtypes == unsplit_df.dtypes
    assert values(split_df, *split_df.columns) == values(
        unsplit_df, *unsplit_df.columns
    )
    partition_sizes_df = split_df.groupBy(F.spark_partition_id()).agg(
        F.size(F.collect_list("slot")).alias("n")
    )
    assert max(values(partition_sizes_df, "n")) < (1_200,)
