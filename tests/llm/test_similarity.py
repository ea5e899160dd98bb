import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from meteolake.llm import queries, similarity
from meteolake.llm.forest import LSHForest, trie_nodes
from meteolake.llm.similarity import jaccard_join, deduplicate_by_class
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    make_random_text,
    values,
)
from tests.llm.test_decontamination import split_words


def get_shingles(text):
    words = split_words(text)
    return set(zip(*(words[n:] for n in range(5)))) or {tuple(words) or text or ""}


def brute_force_jaccard_classes(rows):
    """Return (doc_id, class_id, n_links) for each row by comparing all pairs sharing a shingle."""
    shingle_sets = [get_shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for n, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(n)
    classes = [{n} for n in range(len(rows))]
    n_links = [0] * len(rows)
    for a, b in {
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    }:
        if 5 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            for member in (merged_class := classes[a] | classes[b]):
                classes[member] = merged_class
    member_ids = ([rows[n][0] for n in members] for members in classes)
    class_ids = (None if None in doc_ids else min(doc_ids) for doc_ids in member_ids)
    return sort_rows(zip((doc_id for doc_id, _ in rows), class_ids, n_links))


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_trie_nodes_match_iff_prefixes_match():
    labels = np.random.default_rng(1).integers(0, 2, (12, 3, 4))
    nodes = trie_nodes(labels)
    for depth in range(1, 5):
        same_prefix = (labels[:, None, :, :depth] == labels[:, :, :depth]).all(axis=3)
        assert ((nodes[depth - 1, :, None] == nodes[depth - 1]) == same_prefix).all()


@pytest.mark.parametrize("recall", [0.9, 0.9999])
def test_meets_target_recall_for_pairs_at_similarity_threshold(recall):
    forest = LSHForest(recall=recall)
    rng = np.random.default_rng(2)
    indices = np.arange(2)
    n_found = 0
    for hashes in rng.integers(0, 2**64, (600, 50), np.uint64):
        shingle_sets = [hashes[:45], hashes[5:]]
        shares_subtrie = np.equal(*forest.subtries(shingle_sets)).any()
        n_found += shares_subtrie and len(
            forest.links(shingle_sets, indices, indices, np.full(2, -1))
        )
    assert recall <= n_found / 600 <= recall + 0.09


def test_uses_shorter_prefixes_for_texts_with_many_borderline_links():
    forest = LSHForest(recall=0.9)
    rng = np.random.default_rng(3)
    indices = np.arange(60)
    recalls = []
    for hashes in rng.integers(0, 2**64, (30, 68, 5), np.uint64):
        shingle_sets = [
            np.append(hashes[:8], unique_hashes) for unique_hashes in hashes[8:]
        ]
        recalls.append(
            len(forest.links(shingle_sets, indices, indices, np.full(60, -1)))
            / (30 * 59)
        )
    base_recall, short_prefix_recall = (
        1 - forest.miss_chance(0.8, depth) for depth in forest.depths[-2:]
    )
    assert np.mean(recalls) > (base_recall + short_prefix_recall) / 2


@pytest.mark.parametrize("block_bytes", [2**21, 2**16])
def test_matches_brute_force_on_many_near_duplicates_and_edge_case_rows(
    spark, block_bytes
):
    rows = [
        (n, apply_random_edits(make_random_text(1, 150), n, n % 5)) for n in range(200)
    ]
    chain_words = make_random_text(2, 900).split()
    rows += [(500 - n, " ".join(chain_words[8 * n : 8 * n + 100])) for n in range(100)]
    rows += [
        (600, "Two words"),
        (601, "two, WORDS."),
        (602, "words two"),
        *make_edge_case_rows(),
    ]
    rows += [
        (603, make_random_text(904, 71)),
        (604, apply_random_edits(make_random_text(905, 60_000), 1, 500)),
    ]
    joined_df = jaccard_join(make_documents_df(spark, rows), block_bytes=block_bytes)
    assert values(
        joined_df, "doc_id", "class_id", "n_links"
    ) == brute_force_jaccard_classes(rows)


def test_texts_that_share_only_a_passage_are_not_tiled(spark, monkeypatch):
    passage = make_random_text(5, 150)
    rows = [(n, f"{passage} {make_random_text(100 + n, 40)}") for n in range(300)]
    rows += [
        (300, apply_random_edits(rows[0][1], 1, 1)),
        (301, passage),
        (302, f"{passage} {make_random_text(6, 36)}"),
    ]
    tile_inputs = []
    original_tiles = similarity._tiles
    monkeypatch.setattr(
        similarity,
        "_tiles",
        lambda *args: tile_inputs.append(args[1]) or original_tiles(*args),
    )
    joined_df = jaccard_join(make_documents_df(spark, rows), block_bytes=2**13)
    assert values(
        joined_df, "doc_id", "class_id", "n_links"
    ) == brute_force_jaccard_classes(rows)
    assert max(values(tile_inputs[0].groupBy("leader").count(), "count")) <= (32,)


def test_near_duplicate_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    text = make_random_text(7, 200)
    rows = [(n, f"{text} variant{n}") for n in range(120)] + [
        (0, f"{text} variant0")
    ] * 2
    rows += [
        (200, apply_random_edits(text, 1, 4)),
        (201, apply_random_edits(text, 2, 9)),
        (202, text.upper()),
    ]
    tile_outputs = []
    original_tiles = similarity._tiles
    monkeypatch.setattr(
        similarity,
        "_tiles",
        lambda *args: tile_outputs.append(original_tiles(*args)) or tile_outputs[0],
    )
    joined_df = jaccard_join(make_documents_df(spark, rows), block_bytes=2**12)
    assert values(
        joined_df, "doc_id", "class_id", "n_links"
    ) == brute_force_jaccard_classes(rows)
    assert tile_outputs[0].count() < 10 * len(rows)


def test_preserves_links_between_cliques(spark):
    words = make_random_text(8, 130).split()
    texts = [" ".join(words[start : start + 100]) for start in (0, 9, 30)]
    rows = [(n, f"{texts[n % 3]} variant{n} {'and ' * (n % 4)}") for n in range(150)]
    joined_df = jaccard_join(make_documents_df(spark, rows), block_bytes=2**13)
    assert values(
        joined_df, "doc_id", "class_id", "n_links"
    ) == brute_force_jaccard_classes(rows)


def test_deduplication_keeps_one_row_per_class(spark):
    words = make_random_text(3, 60).split()
    expected = [
        (1, " ".join(words[:49])),
        (3, " ".join(words[11:])),
        (None, ""),
        (1, make_random_text(4, 9)),
    ]
    duplicates = [(2, " ".join(words[5:54])), expected[0], (4, None)]
    documents_df = make_documents_df(spark, expected + duplicates)
    deduped_df = deduplicate_by_class(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert values(deduped_df, "doc_id", "text") == sort_rows(expected)


def test_handles_empty_input_and_rejects_unreachable_recall(spark):
    assert jaccard_join(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError):
        LSHForest(threshold=0.1, n_trees=4)


def test_query_finds_every_link(spark, corpus_dir, corpus):
    actual = values(
        queries.jaccard_classes(spark, corpus_dir), "doc_id", "class_id", "n_links"
    )
    assert actual == brute_force_jaccard_classes(corpus)
