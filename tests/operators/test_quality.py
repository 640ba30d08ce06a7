from __future__ import annotations

from chronomart.operators import quality
from tests.comparison import rows_of


def test_key_violations(frame):
    rows = frame("a int, b string", [(1, "x"), (1, "x"), (1, "X"), (2, None)])
    assert rows_of(quality.key_violations(rows, ["a", "b"])) == [
        (1, "x", "duplicate", 2),
        (2, None, "null_key", 1),
    ]


def test_empty_text_is_an_unknown_label_but_null_is_not(frame):
    rows = frame(
        "a string, b string", [("x", ""), ("X", None), ("X", "y"), (None, None)]
    )
    assert rows_of(quality.enum_violations(rows, {"a": ["x"], "b": ["y"]})) == [
        ("a", "X", 2),
        ("b", "", 1),
    ]


def test_a_partition_with_exactly_the_required_share_is_ready(frame):
    keys_per_day = {1: [1, 2, 3, 4], 2: [1, 2], 3: [1, 1, 1], 9: range(100)}
    rows = frame(
        "day int, id int",
        [(day, key) for day, keys in keys_per_day.items() for key in keys],
    )
    assert rows_of(
        quality.partition_status(rows, "day", "id", 1, 4, min_share=0.5)
    ) == [
        (1, 4, "ready"),
        (2, 2, "ready"),
        (3, 1, "underfilled"),
        (4, 0, "missing"),
    ]


def test_a_diff_counts_copies_and_matches_nulls(frame):
    left = frame("v string", [("a",), ("a",), ("a",), (None,)])
    right = frame("v string", [("a",), (None,), ("b",)])
    assert rows_of(quality.table_diff(left, right)) == [
        ("left", "a", 2),
        ("right", "b", 1),
    ]
    assert rows_of(quality.table_diff(left, left.repartition(3))) == []
