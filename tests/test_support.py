"""Test that assert_same_rows detects every kind of mismatch, since most other tests rely on it."""

import pytest

from tests.support import assert_same_rows

ROWS = [
    {"key": "a", "value": 0.3},
    {"key": "a", "value": 0.3},
    {"key": None, "value": None},
]


def test_assert_same_rows_ignores_order_and_float_rounding():
    assert_same_rows(ROWS, [ROWS[2], {"value": 0.1 + 0.2, "key": "a"}, ROWS[0]])


@pytest.mark.parametrize(
    "other",
    [
        ROWS[1:],
        [ROWS[0], ROWS[2], ROWS[2]],
        [{"key": "a", "value": 0.300001}, *ROWS[1:]],
        [{"key": "A", "value": 0.3}, *ROWS[1:]],
        [*ROWS[:2], {"key": "", "value": None}],
        [*ROWS[:2], {"key": None, "value": float("nan")}],
        [dict(row, extra=1) for row in ROWS],
    ],
)
def test_assert_same_rows_raises_on_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows(ROWS, other)
