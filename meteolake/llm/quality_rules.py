"""Heuristic quality rules as a table of thresholds, compiled into Spark expressions.

The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.documents import unique_column_name, text_or_empty
from meteolake.llm.words import stop_words

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)
_SPACE = " \t\n\x0b\x0c\r"


class Rule(NamedTuple):
    """Inclusive bounds (`least`, `most`) on `count`, or on `count / per` if `per` is set."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("length", "n_words", least=50),
    Rule("repeated_words", "n_repeat_words", per="n_words", most=0.5),
    Rule("word_length", "word_chars", per="n_words", least=2.5, most=12),
    Rule("symbols", "n_symbols", per="n_words", most=0.1),
    Rule("stop_words", "n_stop_words", per="n_words", least=0.02),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would recompute it inside a lambda."""
    return F.transform(F.array(value), func)[0]


def _count_matching(values: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(values, predicate))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a duplicate trigram. Sorting makes duplicates adjacent."""

    def build_trigram(pos: Column) -> Column:
        trigram = F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return F.struct(trigram.cast("binary").alias("run"), pos.alias("at"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = F.get(trigrams, i - 1)
            next_entry = F.get(trigrams, i + 1)
            return (entry["run"] == prev_entry["run"]) | (
                entry["run"] == next_entry["run"]
            )

        positions = F.transform(
            F.filter(trigrams, is_duplicate)["at"], lambda pos: F.sequence(pos, pos + 2)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    trigrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_trigram)
    )
    return F.when(
        F.size(words) > 3, _bind_once(trigrams, count_covered_words)
    ).otherwise(0)


def text_counts(text: Column, stop_list: Sequence[str]) -> Column:
    """Return a struct of `COUNTS`, splitting words on ASCII whitespace and ignoring blank lines."""
    stop_word_forms = sorted(
        {form for word in stop_list for form in (word, word.capitalize())}
    )

    def build_counts(words: Column, lines: Column) -> Column:
        trimmed_lines = F.transform(lines, lambda line: F.rtrim(line, F.lit(_SPACE)))
        without_symbols = F.regexp_replace(text, "[#*$%&|<>]", "")
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.octet_length(text) - F.octet_length(without_symbols),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": _count_matching(
                words, lambda word: word.isin(stop_word_forms)
            ),
            "n_lines": F.size(lines),
            "n_bullet_lines": _count_matching(
                lines, lambda line: line.rlike(r"\A\s*+[-*•‣◦]\s")
            ),
            "n_ellipsis_lines": _count_matching(
                trimmed_lines, lambda line: line.endswith("...") | line.endswith("…")
            ),
        }
        return F.struct(*(values[name].cast("long").alias(name) for name in COUNTS))

    all_words = F.array_remove(F.split(text, r"\s"), "")
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return _bind_once(
        all_words,
        lambda words: _bind_once(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def broken_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    """Return the names of violated rules in `rules` order. A ratio with a zero denominator passes."""

    def name_if_violated(rule: Rule) -> Column:
        if rule.count not in COUNTS or rule.per not in (*COUNTS, None):
            raise ValueError(
                f"rule {rule.name} must use the counts {', '.join(COUNTS)}"
            )
        value = F.try_divide(
            counts[rule.count], counts[rule.per] if rule.per else F.lit(1)
        )
        return F.when(
            (value < F.lit(rule.least)) | (value > F.lit(rule.most)), rule.name
        )

    return F.array_compact(F.array(*map(name_if_violated, rules)).cast("array<string>"))


def apply_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_list: Sequence[str] | None = None,
) -> DataFrame:
    """Add the `COUNTS` columns, `broken_rules`, and a `kept` flag for rows with no violations.

    Each row is evaluated independently with built-in functions and no shuffle, in time near linear
    in the text length. A null or empty text has counts of 0. Thresholds are inclusive.
    """
    counts_col = unique_column_name(documents, "counts")
    counts = F.col(counts_col)
    violations = broken_rules(counts, rules)
    result_columns = {"broken_rules": violations, "kept": F.size(violations) == 0}
    with_counts = documents.withColumn(
        counts_col, text_counts(text_or_empty(), stop_list or stop_words())
    )
    return with_counts.withColumns(
        {name: counts[name] for name in COUNTS} | result_columns
    ).drop(counts_col)
