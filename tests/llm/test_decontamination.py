import random
import re

from hypothesis import given
from hypothesis import strategies as st

from meteolake.llm import queries
from meteolake.llm.decontamination import drop_contaminated, find_contamination, winnow
from meteolake.llm.words import TokenizedTexts
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    make_random_text,
    values,
)
from tests.support import assert_same_rows, connect_duckdb, make_df

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items, window=13):
    ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            ids_by_ngram.setdefault(tuple(words[start : start + size]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = split_words(text)
        hits = set()
        matched_ids = set()
        for size in set(map(len, ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if ids := ids_by_ngram.get(tuple(words[start : start + size])):
                    hits = hits | set(range(start, start + size))
                    matched_ids = matched_ids | ids
        yield doc_id, len(words), sorted(hits), sorted(matched_ids - {None})


def assert_matches_brute_force(spark, rows, items):
    result_df = find_contamination(
        make_documents_df(spark, rows), make_df(spark, BENCHMARK_SCHEMA, items)
    )
    expected = sort_rows(brute_force_contamination(rows, items))
    assert values(result_df, "doc_id", "n_words", "hit_words", "item_ids") == expected


@given(st.lists(st.text(max_size=40), max_size=4))
def test_words_are_tokenized_and_hashed_by_content(texts):
    words = TokenizedTexts([text.encode() for text in texts])
    expected = [[word.decode() for word in split_words(text)] for text in texts]
    assert words.spelled(words.bounds[:-1], words.bounds[1:]).to_pylist() == expected
    all_words = sum(expected, [])
    assert (
        len(set(all_words))
        == len(set(words.hashes))
        == len(set(zip(all_words, words.hashes)))
    )


@given(st.lists(st.sampled_from("abc"), max_size=60))
def test_winnow_selects_rightmost_minimum_hash_per_window(letters):
    words = TokenizedTexts([" ".join(letters).encode()])
    hashes = words.grams(3)
    windows = (range(start, start + 4) for start in range(len(letters) - 5))
    expected = {min(reversed(window), key=hashes.__getitem__) for window in windows}
    assert winnow(words, 3, 6)[0].tolist() == sorted(expected)


def test_handles_repetitive_texts_and_varying_item_lengths(spark):
    rng = random.Random(1)
    items = [
        (n, " ".join(rng.choices("ab" if n > 6 else "abcdefg", k=n)))
        for n in range(2, 40)
    ]
    rows = [
        (n, " ".join(rng.choices("abAB" * 9 + "cdefgz", k=3 * n))) for n in range(120)
    ]
    assert_matches_brute_force(spark, rows, [*items, (1, "Z!")])


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    excerpt = " ".join(make_random_text(905, 60_000).split()[-20:])
    items = [
        (1, excerpt),
        (1, excerpt),
        (None, make_random_text(907, 15)),
        (2, None),
        (3, ""),
        (4, "ΟΔΟΣ"),
    ]
    assert_matches_brute_force(
        spark,
        make_edge_case_rows(),
        [*items, (5, make_random_text(904, 13)), (6, "οδος")],
    )


def test_common_phrase_does_not_cause_join_explosion(spark):
    # The phrase is one word shorter than a window. Pairing every document and item that
    # contains it would take 400 million comparisons.
    phrase, n_rows = make_random_text(1, 12), 20_000
    benchmark_df = make_df(
        spark, BENCHMARK_SCHEMA, [(n, f"{phrase} item{n}") for n in range(n_rows)]
    )
    rows = [(n, f"{phrase} document{n}") for n in range(n_rows)]
    result_df = find_contamination(
        make_documents_df(spark, [*rows, (-1, f"so {phrase} item7")]), benchmark_df
    )
    assert values(result_df.filter("n_hit > 0"), "doc_id", "n_hit", "item_ids") == [
        (-1, 13, [7])
    ]


def test_handles_long_text_repeating_ngram_shared_by_many_items(spark):
    passage = make_random_text(1, 15)
    n_items = 300
    n_repeats = 4_000
    benchmark_df = make_df(
        spark, BENCHMARK_SCHEMA, [(n, f"{passage} item{n}") for n in range(n_items)]
    )
    result_df = find_contamination(
        make_documents_df(spark, [(1, f"{passage} x " * n_repeats)]), benchmark_df
    )
    assert values(result_df, "n_hit", "item_ids") == [
        (15 * n_repeats, list(range(n_items)))
    ]


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, make_edge_case_rows(), [])
    assert_matches_brute_force(spark, [], [(1, make_random_text(1, 20))])


def test_drops_documents_at_five_percent_contamination_threshold(spark):
    item_words = make_random_text(1, 30).split()
    excerpt = " ".join(item_words[5:18]).replace("the", "THE")
    clean_rows = [
        (1, f"{excerpt} {make_random_text(2, 248)}"),
        (2, " ".join(item_words[:12])),
        (None, None),
        (1, ""),
    ] * 2
    contaminated_rows = [
        (1, f"{excerpt} x {make_random_text(2, 246)}"),
        (None, excerpt),
        (None, excerpt),
    ]
    documents_df = make_documents_df(spark, clean_rows + contaminated_rows)
    clean_df = drop_contaminated(
        documents_df, make_df(spark, BENCHMARK_SCHEMA, [(1, ", ".join(item_words))])
    )
    assert clean_df.columns == documents_df.columns
    assert values(clean_df, "doc_id", "text") == sort_rows(clean_rows)


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = connect_duckdb(corpus_dir).sql(
        queries.get_reference_sql("benchmark_contamination")
    )
    assert expected.filter("contaminated").fetchall()
    assert_same_rows(
        queries.benchmark_contamination(spark, corpus_dir), expected.to_arrow_table()
    )
