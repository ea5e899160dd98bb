import numpy as np
import pytest

from meteolake.llm import bloom, queries
from meteolake.llm.line_dedup import drop_repeated_lines
from tests.llm.support import make_documents_df, make_edge_case_rows, sort_rows, values
from tests.support import assert_same_rows, connect_duckdb, make_df

SHARED = "Shared " + "é" * 33
SHORT = "😀" * 39
RARE = "a line that only four documents have in them"


def test_bloom_filter_detects_duplicates_within_and_across_partitions(spark):
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
    hashes_df = make_df(
        spark, "hash long", zip([*hashes.tolist(), *hashes[:500].tolist()])
    )
    duplicate_filter = bloom.build_duplicate_filter(
        hashes_df.repartition(4), max_bytes=40_000
    ).value
    is_candidate = bloom.may_contain(duplicate_filter, hashes)
    assert is_candidate[:500].all() and is_candidate[500:].mean() < 0.02


def test_undersized_bloom_filter_matches_every_hash(spark):
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
    duplicate_filter = bloom.build_duplicate_filter(
        make_df(spark, "hash long", zip(hashes.tolist())), max_bytes=800
    )
    assert (
        len(duplicate_filter.value) == 1
        and bloom.may_contain(duplicate_filter.value, hashes).all()
    )


@pytest.mark.parametrize(
    "limits", [{}, {"max_filter_bytes": 8, "max_broadcast_keys": 0}]
)
@pytest.mark.parametrize("keep, keeper", [("first", None), ("last", 4)])
def test_duplicate_line_is_kept_only_in_first_or_last_document(
    spark, keep, keeper, limits
):
    cases = [
        (None, f"{SHARED}\n{SHORT}", SHORT),
        (1, f"\n\t {SHARED}\r\n{SHORT}\n{RARE}\n", f"\n{SHORT}\n{RARE}\n"),
        (2, f"{RARE}\nSHARED{SHARED[6:]}\n{SHORT}", f"{RARE}\n{SHORT}"),
        (2, f"{RARE}\nSHARED{SHARED[6:]}\n{SHORT}", f"{RARE}\n{SHORT}"),
        (3, f"{SHARED}\n{SHARED}", ""),
        (3, f"{SHARED.upper()}\n{SHORT}\n{RARE}\n{RARE}", None),
        (4, f"{SHARED}\n{SHORT}\n{RARE}\n{SHARED}", f"{SHORT}\n{RARE}"),
        *((doc_id, text, None) for doc_id, text in make_edge_case_rows()),
    ]
    expected = []
    for doc_id, text, deduped_text in cases:
        n_lines = (text or "").count("\n") + 1
        if deduped_text is None or doc_id == keeper:
            expected.append((doc_id, text, n_lines, 0, "given"))
        else:
            n_kept = deduped_text.count("\n") + bool(deduped_text)
            expected.append((doc_id, deduped_text, n_lines, n_lines - n_kept, "given"))
    documents_df = make_documents_df(spark, [case[:2] for case in cases])
    result_df = drop_repeated_lines(documents_df, keep=keep, **limits)
    assert result_df.columns == [*documents_df.columns, "n_lines", "n_dropped"]
    assert values(
        result_df, "doc_id", "text", "n_lines", "n_dropped", "lines"
    ) == sort_rows(expected)


def test_handles_document_with_many_duplicate_lines(spark):
    rows = [(0, f"{SHARED}\nx\n" * 50_000), *((n, SHARED) for n in range(1, 5))]
    result_df = drop_repeated_lines(make_documents_df(spark, rows), keep="last").filter(
        "doc_id = 0"
    )
    assert values(result_df, "text", "n_dropped") == [("x\n" * 50_000, 50_000)]


def test_handles_empty_input(spark):
    assert values(drop_repeated_lines(make_documents_df(spark, [])), "text") == []


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = connect_duckdb(corpus_dir).sql(queries.get_reference_sql("line_dedup"))
    assert expected.filter("n_dropped > 0").fetchall()
    assert_same_rows(queries.line_dedup(spark, corpus_dir), expected.to_arrow_table())
