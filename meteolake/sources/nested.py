"""Flatten nested JSON whose schema is not known in advance."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.runtime import repartition_for_parsing

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEAVES_PER_BATCH = 50_000
_SPACE = r"[ \t\r\n]*"
_STRING = r'"[^"\\\x00-\x1f]*(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*)*"'
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_KEY = re.compile(rf"{_SPACE}({_STRING}){_SPACE}:")
# Matches a scalar, an empty container, or the opening bracket of a non-empty container.
_VALUE = re.compile(
    rf"{_SPACE}(?:({_STRING}|{_NUMBER}|true|false|null)|\[{_SPACE}\]|\{{{_SPACE}\}}|([\[{{]))"
)
_NEXT_CHARACTER = re.compile(rf"{_SPACE}(.?)")


def _encode_utf8(token: str) -> bytes:
    if token.startswith('"'):
        token = json.loads(token) if "\\" in token else token[1:-1]
    return token.encode(errors="replace")


def _extract_leaves(text: str) -> dict[bytes, bytes | None]:
    """Map each leaf path to its value, both UTF-8 encoded. Return an empty dict for invalid JSON.

    Uses an explicit stack instead of recursion, so nesting depth is unlimited.
    """
    leaves = {}
    bracket_stack = []
    path_parts = []
    pos = 0
    while value_match := _VALUE.match(text, pos):
        (leaf, open_bracket), pos = value_match.groups(), value_match.end()
        if leaf:
            leaves[b"_".join(path_parts)] = (
                None if leaf == "null" else _encode_utf8(leaf)
            )
        if open_bracket:
            bracket_stack.append("]" if open_bracket == "[" else "}")
            path_parts.append(b"-1")
        else:
            while [
                (delimiter_match := _NEXT_CHARACTER.match(text, pos))[1]
            ] == bracket_stack[-1:]:
                del bracket_stack[-1], path_parts[-1]
                pos = delimiter_match.end()
            if not bracket_stack or delimiter_match[1] != ",":
                return {} if bracket_stack or delimiter_match[1] else leaves
            pos = delimiter_match.end()
        if bracket_stack[-1] == "]":
            path_parts[-1] = b"%d" % (int(path_parts[-1]) + 1)
        elif key_match := _KEY.match(text, pos):
            path_parts[-1], pos = _encode_utf8(key_match[1]), key_match.end()
        else:
            break
    return {}


def _flatten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, documents = batch.columns
        column_names = [batch.schema.names[0], "leaf_path", "leaf_value"]
        leaves_by_document = enumerate(
            _extract_leaves(document.as_py()) for document in documents
        )
        leaf_rows = (
            (index, *leaf)
            for index, leaves in leaves_by_document
            for leaf in leaves.items()
        )
        while batch_rows := list(islice(leaf_rows, _LEAVES_PER_BATCH)):
            document_indices, *columns = zip(*batch_rows)
            leaf_arrays = (pa.array(column, pa.string()) for column in columns)
            yield pa.record_batch(
                [keys.take(list(document_indices)), *leaf_arrays], column_names
            )


def flatten_nested(df: DataFrame, key_col: str, json_col: str) -> DataFrame:
    """Flatten the JSON object or array in `json_col` into one row per `key_col` value and leaf.

    `leaf_path` joins keys and zero-based indexes with `_`; if paths collide, the last value is kept.
    Numbers keep their original formatting, null leaves are kept and empty containers are dropped.
    Input rows are deduplicated on `key_col`. Documents are traversed in Python on the executors,
    because SQL would need one pass per nesting level.
    """
    documents_df = df.filter(F.col(json_col).rlike(r"\A\s*[\[{]")).select(
        key_col, json_col
    )
    key_type = df.schema[key_col].dataType.simpleString()
    return repartition_for_parsing(documents_df.dropDuplicates([key_col])).mapInArrow(
        _flatten, f"{key_col} {key_type}, leaf_path string, leaf_value string"
    )
