import random
import re
from collections import Counter

import pytest

from meteolake.llm import queries
from meteolake.llm.quality_rules import Rule, apply_rules
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    make_random_text,
    values,
)
from tests.support import get_executed_plan, make_df

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_quality_metrics(doc_id, text):
    words = WORD_PATTERN.findall(text := text or "")
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_metrics_match_brute_force_on_random_and_edge_case_texts(spark):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices("aab#é😀  \n\n\r\x0b\x1c\xa0", k=n)))
        for n in range(200)
    ]
    rows += [
        (300, "a a a a"),
        (301, "a a a"),
        (302, "x " * 50_000),
        *make_edge_case_rows(),
    ]
    result_df = apply_rules(make_documents_df(spark, rows))
    assert values(result_df, *BASE_COLUMNS, "counts") == sort_rows(
        (*brute_force_quality_metrics(*r), "given") for r in rows
    )


def test_each_rule_enforces_its_threshold(spark):
    lines = [make_random_text(n, 10) for n in range(10)]
    cases = {
        make_random_text(1, 50): [],
        make_random_text(1, 49): ["length"],
        None: ["length"],
        f"{make_random_text(1, 25)} x {make_random_text(2, 48)} y {make_random_text(1, 25)}": [],
        f"{make_random_text(1, 26)} x {make_random_text(2, 48)} y {make_random_text(1, 26)}": [
            "repeated_words"
        ],
        make_random_text(1, 60) + "z" * 600: ["word_length"],
        make_random_text(1, 60) + "#" * 6: [],
        make_random_text(1, 60) + "#" * 7: ["symbols"],
        make_random_text(1, 90).replace("the ", ""): ["stop_words"],
        make_random_text(1, 60) + "\nmenu" * 4: ["repeated_lines"],
        "".join(f" • {line}\n" for line in lines): ["bullet_lines"],
        "... \n".join(lines): ["ellipsis_lines"],
    }
    result_df = apply_rules(make_documents_df(spark, list(enumerate(cases))))
    expected = [
        (n, violations, not violations) for n, violations in enumerate(cases.values())
    ]
    assert values(result_df, "doc_id", "broken_rules", "kept") == sort_rows(expected)


def test_custom_rules_compile_to_a_projection(spark):
    documents_df = spark.range(4).selectExpr(
        "id AS doc_id", "repeat('a ', int(id)) AS text"
    )
    result_df = apply_rules(documents_df, [Rule("short", "n_words", least=1, most=2)])
    assert values(result_df.filter("kept"), "doc_id") == [(1,), (2,)]
    assert not re.search("Exchange|Python|Generate", get_executed_plan(result_df))
    assert apply_rules(documents_df, []).filter("kept").count() == 4
    with pytest.raises(ValueError):
        apply_rules(documents_df, [Rule("unknown", "n_vowels")])


def test_handles_empty_input(spark):
    assert apply_rules(make_df(spark, "doc_id long, text string", [])).count() == 0


def test_query_metrics_are_exact_and_filter_agrees_with_labels(
    spark, corpus_dir, corpus
):
    result_df = queries.quality_rules(spark, corpus_dir)
    metrics = [brute_force_quality_metrics(*row) for row in corpus]
    expected = [(*row, row[1] < 50 or 100 * row[5] > 50 * row[1]) for row in metrics]
    assert values(result_df, *BASE_COLUMNS, "base_failed") == sort_rows(expected)
    labeled_df = result_df.join(
        queries.read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        values(labeled_df.filter("n_words >= 50"), "quality", "kept")
    )
    assert (
        confusion_matrix[1, False] + confusion_matrix[0, True]
        <= 0.02 * confusion_matrix.total()
    )
