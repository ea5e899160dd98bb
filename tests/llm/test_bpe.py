import os
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from meteolake.llm import bpe, queries
from meteolake.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    make_random_text,
    values,
)
from tests.support import make_df

VOCABULARIES = [WORD_VOCABULARY, BYTE_VOCABULARY]
FRAGMENTS = [
    *" \n\t\r.,!'<|>-1éÉßΣİ̸́  　\x85\x1c中😀",
    *("the", "The", "'s", "'LL", "  ", "\n\n", "<|endoftext|>", "<|ENDOFTEXT|>"),
    *("a" * 70, "ing" * 50),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
    "".join
)

load_cached_tokenizer = cache(queries.load_tokenizer)


@cache
def library(name):
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def get_reference_round_trip(name, text):
    ids = library(name).encode(text or "", add_special_tokens=False).ids
    return ids, library(name).decode(ids, skip_special_tokens=False)


def get_expected_token_row(name, text):
    ids, decoded = get_reference_round_trip(name, text)
    return len(ids), np.array(ids, "<u4").tobytes(), decoded


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, max_examples=150)
@given(texts=st.lists(TEXTS, min_size=1, max_size=12))
def test_round_trip_matches_reference_tokenizer(name, texts):
    ids = load_cached_tokenizer(name).encode(pa.array(texts))
    actual = zip(ids.to_pylist(), load_cached_tokenizer(name).decode(ids).to_pylist())
    assert list(actual) == [get_reference_round_trip(name, text) for text in texts]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_encode_handles_edge_case_rows(spark, name):
    rows = [*make_edge_case_rows(), (1, make_random_text(1, 3000).replace(" ", ""))]
    encoded_df = bpe.encode(
        make_documents_df(spark, rows), load_cached_tokenizer(name), round_trip=True
    )
    actual = values(encoded_df, "doc_id", "encoded", "n_tokens", "token_ids", "decoded")
    assert actual == sort_rows(
        (doc_id, "given", *get_expected_token_row(name, text)) for doc_id, text in rows
    )


def test_byte_level_round_trip_is_lossless(spark):
    tokenizer = load_cached_tokenizer(BYTE_VOCABULARY)
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, make_edge_case_rows()), tokenizer),
        tokenizer,
    )
    assert values(decoded_df, "doc_id", "decoded") == sort_rows(
        (i, t or "") for i, t in make_edge_case_rows()
    )


def test_decode_handles_null_ids_and_truncated_utf8(spark):
    truncated_ids = get_expected_token_row(BYTE_VOCABULARY, "😀")[1][:4]
    tokens_df = make_df(spark, "token_ids binary", [(None,), (truncated_ids,)])
    assert values(
        bpe.decode(tokens_df, load_cached_tokenizer(BYTE_VOCABULARY)), "decoded"
    ) == [("",), ("�",)]


def test_handles_empty_input(spark):
    assert (
        values(
            bpe.encode(
                make_documents_df(spark, []), load_cached_tokenizer(WORD_VOCABULARY)
            ),
            "token_ids",
        )
        == []
    )


def test_query_matches_reference_tokenizer(spark, corpus_dir, corpus):
    token_rows = (
        (doc_id, *get_expected_token_row(WORD_VOCABULARY, text))
        for doc_id, text in corpus
    )
    expected = [
        (
            doc_id,
            n_tokens,
            sha256(ids).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )
        for doc_id, n_tokens, ids, decoded in token_rows
    ]
    assert values(queries.bpe_round_trip(spark, corpus_dir), "*") == sort_rows(expected)
