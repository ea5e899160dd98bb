"""Tests for PII detection. All names, addresses, numbers and keys are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from meteolake.llm import queries
from meteolake.llm.pii import find_personal_data
from meteolake.llm.weak_supervision import estimate_labels, fit_logistic, sigmoid
from tests.llm.support import make_documents_df, make_edge_case_rows, sort_rows, values


def extract_digits(span):
    return [int(character) for character in span if character.isdigit()]


def is_card(span):
    digits = extract_digits(span)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


HIGH_CONFIDENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 8 <= len(extract_digits(span)) <= 15,
    ),
}


def find_high_confidence_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in HIGH_CONFIDENCE_RULES.items()
        if re.search("[0-9@]", text or "")
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_high_confidence_spans_match_reference_on_random_and_edge_case_texts(spark):
    rng = random.Random(1)
    parts = [*"@.. -+_(é😀a", "1", "007", "255", "256", "1.2.3", "a@b.c"]
    parts += ["4111 1111 1111 1111", "+44 20"]
    rows = [
        (n, "".join(rng.choices(parts, k=n % 40))) for n in range(800)
    ] + make_edge_case_rows()
    actual = [
        (doc_id, [(s["kind"], s["start"], s["end"]) for s in spans if s["certain"]])
        for doc_id, spans in values(
            find_personal_data(make_documents_df(spark, rows)), "*"
        )
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, find_high_confidence_spans(text)) for doc_id, text in rows
    )
    assert {kind for _, spans in actual for kind, _, _ in spans} == set(
        HIGH_CONFIDENCE_RULES
    )


def test_long_repetitive_texts_do_not_hang_or_overflow(spark):
    fragments = ["1", "1 ", "a", "a.", "1.", "Ab ", "a1", "+1 ", "a-"]
    rows = [
        (n, f"{fragment * 100_000} 1@ x@{fragment * 100_000}")
        for n, fragment in enumerate(fragments)
    ]
    assert find_personal_data(make_documents_df(spark, rows)).count() == len(fragments)


def test_classifier_adds_spans_supported_by_labeling_functions(spark):
    cases = {
        "Dear Alice Zorn, the Apache License applies in New York.": [
            ("name", "Alice Zorn")
        ],
        "That is so, Quill Varnak said.": [("name", "Quill Varnak")],
        "Buy Buy Buy Cheap Goods": [],
        "call me at (212) 555-0142 or +1 (212) 555-0143": [
            ("phone", "+1 (212) 555-0143"),
            ("local_phone", "(212) 555-0142"),
        ],
        "SSN: 123-45-6789, not 000-12-3456": [("national_id", "123-45-6789")],
        "to IBAN DE89 3704 0044 0532 0130 00.": [
            ("iban", "DE89 3704 0044 0532 0130 00")
        ],
        "account 123456789. It has some 987654321 bytes": [
            ("account_number", "123456789")
        ],
        f'token = "{"a1" * 20}" in well-known-page-name-2024': [("secret", "a1" * 20)],
    }
    texts = list(cases)
    for doc_id, spans in values(
        find_personal_data(make_documents_df(spark, [*enumerate(texts)])), "*"
    ):
        text = texts[doc_id]
        assert [(s["kind"], text[s["start"] : s["end"]]) for s in spans] == cases[text]


def test_label_model_recovers_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.6])
    true_labels = rng.choice([-1, 1], (30_000, 1))
    votes = np.where(rng.random((30_000, 5)) < accuracies, true_labels, -true_labels)
    patterns, counts = np.unique(votes[:20_000], axis=0, return_counts=True)
    estimated_accuracies, probabilities = estimate_labels(
        patterns, np.zeros(len(counts), int), counts
    )
    assert estimated_accuracies == pytest.approx(accuracies, abs=0.03)
    holdout_votes = votes[20_000:]
    is_positive = true_labels[20_000:, 0] > 0
    predictions = (
        sigmoid(holdout_votes @ fit_logistic(patterns, probabilities, counts)) > 0.5
    )
    majority_vote = holdout_votes.sum(axis=1) > 0
    assert (predictions == is_positive).mean() > (
        majority_vote == is_positive
    ).mean() + 0.02


def test_handles_empty_input_and_text_without_candidates(spark):
    assert find_personal_data(make_documents_df(spark, [])).count() == 0
    assert values(
        find_personal_data(make_documents_df(spark, [(1, "plain")])), "*"
    ) == [(1, [])]


def test_query_finds_all_high_confidence_spans_and_does_not_flag_clean_texts(
    spark, corpus_dir, corpus
):
    texts = dict(corpus)
    actual = values(queries.personal_data(spark, corpus_dir), "*")
    assert len(actual) == len(texts)
    for doc_id, *counts, digest, reported_spans in actual:
        spans = find_high_confidence_spans(texts[doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in HIGH_CONFIDENCE_RULES
        ]
        assert digest == sha256(
            serialized_spans.encode()
        ).hexdigest() and reported_spans.startswith(serialized_spans)
        assert bool(reported_spans) == bool(
            spans or re.search("[0-9a-fA-F]{40}|[0-9]{16}", texts[doc_id])
        )
