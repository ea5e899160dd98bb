from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from meteolake.llm import queries
from meteolake.llm.packing import (
    PackingConfig,
    as_matrix,
    best_fit_decreasing,
    pack,
    write_packed,
)
from meteolake.llm.queries import BYTE_VOCABULARY
from tests.llm.support import make_documents_df, make_edge_case_rows, sort_rows, values
from tests.llm.test_bpe import get_reference_round_trip, load_cached_tokenizer

EOS_TOKEN_ID = 50256


def get_expected_segments(rows, length):
    tokenized = [
        (doc_id, [*get_reference_round_trip(BYTE_VOCABULARY, text)[0], EOS_TOKEN_ID])
        for doc_id, text in rows
    ]
    return sort_rows(
        (doc_id, start, ids[start : start + length])
        for doc_id, ids in tokenized
        for start in range(0, len(ids), length)
    )


def unpack_segments(table, length):
    """Validate position ids and padding, and yield `(doc_id, offset, tokens)` for each segment."""
    matrices = (
        as_matrix(table[name], length).tolist()
        for name in ("input_ids", "position_ids")
    )
    for row, ids, positions in zip(table.to_pylist(), *matrices, strict=True):
        segments, n_padding = (
            list(pairwise(row["cu_seqlens"])),
            length - row["n_tokens"],
        )
        assert (
            positions
            == [n for a, b in segments for n in range(b - a)] + [0] * n_padding
        )
        assert ids[row["n_tokens"] :] == [EOS_TOKEN_ID] * n_padding
        for doc_id, offset, (start, end) in zip(
            row["doc_ids"], row["doc_offsets"], segments
        ):
            yield doc_id, offset, ids[start:end]


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_decreasing_matches_linear_scan(case):
    capacity, lengths = case
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in bin_loads if load + length <= capacity]
        if candidates:
            bin_loads.remove(max(candidates))
        bin_loads.append(max(candidates, default=0) + length)
    sequences = best_fit_decreasing(np.array(lengths, int), capacity)
    assert sorted(
        sum(lengths[i] for i in sequence) for sequence in sequences
    ) == sorted(bin_loads)
    assert sorted(sum(sequences, [])) == list(range(len(lengths)))


def test_small_pools_preserve_edge_case_rows_regardless_of_partitioning(spark):
    config = PackingConfig(length=64, pool_tokens=500)
    tokenizer = load_cached_tokenizer(BYTE_VOCABULARY)
    packed_dfs = [
        pack(make_documents_df(spark, make_edge_case_rows(), n), tokenizer, config, 2)
        for n in (1, 4)
    ]
    assert sort_rows(
        unpack_segments(packed_dfs[0].toArrow(), 64)
    ) == get_expected_segments(make_edge_case_rows(), 64)
    assert values(packed_dfs[0], "*") == values(packed_dfs[1], "*")
    sequence_keys = values(packed_dfs[0], "shard", "sequence")
    assert len(set(sequence_keys)) == len(sequence_keys)


def test_handles_empty_input(spark, tmp_path):
    packed_df = pack(
        make_documents_df(spark, []), load_cached_tokenizer(BYTE_VOCABULARY)
    )
    assert write_packed(packed_df, str(tmp_path / "packed")).count() == 0


def test_query_writes_every_token_with_little_padding(
    spark, corpus_dir, corpus, tmp_path
):
    result_df = queries.packed_sequences(
        spark, corpus_dir, output=str(tmp_path / "packed")
    )
    table = pq.read_table(tmp_path / "packed")
    assert sort_rows(unpack_segments(table, 2048)) == get_expected_segments(
        corpus, 2048
    )
    assert sum(table["n_tokens"].to_pylist()) > 0.99 * 2048 * result_df.count()
