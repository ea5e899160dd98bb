"""Synthetic documents and edge-case rows that every operator must handle."""

import random

from pyspark.sql import functions as F

from tests.support import make_df

# The operators' intermediate and output column names, which input columns may collide with.
CONFLICTING_COLUMNS = (
    "bucket first_slot shard slot identity row found node lines dropped loser leaked counts "
    "encoded n_words n_tokens kept hash digest score label features spans kind given text_hash"
).split()


def make_random_text(seed, n_words):
    """Generate random text that shares no word 5-gram with text from any other seed."""
    rng = random.Random(seed)
    letters = "abdeghilmnorstué"
    words = (
        "".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(n_words)
    )
    return " ".join(word if n % 4 else "the" for n, word in enumerate(words))


def make_edge_case_rows():
    """Return edge cases: nulls, empty text, very long texts and words, duplicate rows and ids."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t\r\n"),
        (903, "?!"),
        (None, make_random_text(904, 70)),
        (None, None),
        (905, make_random_text(905, 60_000)),
        (906, "ab" * 40_000),
        (907, make_random_text(907, 60)),
        (907, make_random_text(907, 60)),
        (908, make_random_text(908, 55)),
        (908, "ΟΔΟΣ İstanbul é 😀 中文\x00\x0b\x85x y"),
    ]


def make_documents_df(spark, rows, n_partitions=3):
    """Build a documents DataFrame with extra columns that expose column name collisions."""
    documents_df = make_df(spark, "doc_id long, text string", rows).repartition(
        n_partitions
    )
    return documents_df.withColumns(
        {name: F.lit("given") for name in CONFLICTING_COLUMNS}
    )


def sort_rows(rows):
    return sorted(rows, key=repr)


def values(df, *columns):
    """Collect the selected columns as row tuples, sorted with `sort_rows`."""
    table = df.select(*columns).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))
