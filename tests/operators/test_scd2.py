from __future__ import annotations

from itertools import groupby, product
from random import Random

import pytest
from pyspark.sql import functions as F

from chronomart.operators import scd2, snapshots
from chronomart.operators.scd2 import Dimension, GapPolicy
from tests.comparison import in_order, collect_sorted_rows

DIMENSION = Dimension(["key"], "period", ["value"], "start", "end")
INPUT_SCHEMA = "key string, period int, value string"
SCD2_SCHEMA = "key string, value string, start int, end int"

# All five-period histories: A and B are values, 0 is null and - is a missing row. Each pattern is also its key.
HISTORY_PATTERNS = ["".join(pattern) for pattern in product("AB0-", repeat=5)]


def make_input_rows(*patterns):
    return [
        (pattern, period, None if symbol == "0" else symbol)
        for pattern in patterns
        for period, symbol in enumerate(pattern, start=1)
        if symbol != "-"
    ]


def compute_expected_versions(rows, split_on_gaps):
    def get_version_key(indexed_row):
        index, (key, period, value) = indexed_row
        return key, value, period - index if split_on_gaps else None

    versions = []
    for (key, value, _), version_rows in groupby(enumerate(rows), get_version_key):
        periods = [period for _, (_, period, _) in version_rows]
        versions.append((key, value, periods[0], periods[-1]))
    return in_order(versions)


def test_reverted_value_starts_new_version(frame):
    history_df = scd2.scd2_backfill(
        frame(INPUT_SCHEMA, make_input_rows("AA0A")), DIMENSION
    )
    assert collect_sorted_rows(history_df.drop("key")) == [
        (None, 3, 3),
        ("A", 1, 2),
        ("A", 4, 4),
    ]


@pytest.mark.parametrize("gaps", list(GapPolicy))
def test_backfill_builds_expected_versions_for_all_patterns(frame, gaps):
    rows = make_input_rows(*HISTORY_PATTERNS)
    history_df = scd2.scd2_backfill(frame(INPUT_SCHEMA, rows * 2), DIMENSION, gaps)
    assert collect_sorted_rows(history_df) == compute_expected_versions(
        rows, split_on_gaps=gaps is not GapPolicy.BRIDGE
    )


@pytest.mark.parametrize("gaps", [GapPolicy.BRIDGE, GapPolicy.SPLIT_ON_MISSED_PERIOD])
def test_long_versions_span_bitmap_boundaries_and_negative_periods(frame, gaps):
    rng = Random(2)
    patterns = [
        "".join(
            rng.choice("AB0-") * rng.choice([1, 2, 61, 62, 63, 130]) for _ in range(8)
        )
        for _ in range(20)
    ]
    rows = [
        (str(index), period - 200, value)
        for index, pattern in enumerate(patterns)
        for _, period, value in make_input_rows(pattern)
    ]
    assert collect_sorted_rows(
        scd2.scd2_backfill(frame(INPUT_SCHEMA, rows), DIMENSION, gaps)
    ) == compute_expected_versions(rows, gaps is not GapPolicy.BRIDGE)


def test_snapshot_missing_for_all_keys_does_not_split_versions(frame):
    history_df = scd2.scd2_backfill(
        frame(INPUT_SCHEMA, make_input_rows("A-AA", "A--A")),
        DIMENSION,
        GapPolicy.SPLIT_ON_MISSED_SNAPSHOT,
    )
    assert collect_sorted_rows(history_df.drop("value")) == [
        ("A--A", 1, 1),
        ("A--A", 4, 4),
        ("A-AA", 1, 4),
    ]


def test_incremental_load_matches_backfill_for_all_patterns(frame):
    rows = make_input_rows(*HISTORY_PATTERNS)
    existing_df = frame(
        SCD2_SCHEMA,
        compute_expected_versions(
            [row for row in rows if row[1] < 5], split_on_gaps=True
        ),
    )
    merged_df = scd2.scd2_increment(
        existing_df, frame(INPUT_SCHEMA, rows).filter("period = 5"), DIMENSION, as_of=4
    )
    assert collect_sorted_rows(merged_df) == compute_expected_versions(
        rows, split_on_gaps=True
    )


def test_out_of_order_merges_match_backfill_for_all_patterns(frame):
    rows = make_input_rows(*HISTORY_PATTERNS)
    incoming_rows = Random(3).sample(rows, len(rows)) + rows[::7]
    history_df = frame(f"{SCD2_SCHEMA}, spans array<struct<start: int, end: int>>", [])
    for batch in (
        incoming_rows[0::3],
        incoming_rows[1::3],
        incoming_rows[2::3],
        incoming_rows[0::3],
    ):
        history_df = scd2.scd2_merge_unordered(
            history_df, frame(INPUT_SCHEMA, batch), DIMENSION
        )
    assert collect_sorted_rows(history_df.drop("spans")) == compute_expected_versions(
        rows, split_on_gaps=False
    )
    assert collect_sorted_rows(
        history_df.select("key", "value", F.inline("spans"))
    ) == compute_expected_versions(rows, split_on_gaps=True)


def test_classifies_change_types(frame):
    input_df = frame(INPUT_SCHEMA, make_input_rows("000", "AA0", "AA-", "A-A"))
    history_df = scd2.scd2_backfill(input_df.filter("period < 3"), DIMENSION)
    assert collect_sorted_rows(
        scd2.classify_changes(
            history_df, input_df.filter("period = 3"), DIMENSION, as_of=2
        )
    ) == [
        ("000", 1, 2, "unchanged"),
        ("A-A", 1, 1, "historical"),
        ("A-A", 3, 3, "new"),
        ("AA-", 1, 2, "missing"),
        ("AA0", 1, 2, "changed"),
    ]


def test_streak_numbers_start_at_zero_and_ignore_gaps(frame):
    streaks_df = scd2.compute_change_streaks(
        frame(INPUT_SCHEMA, make_input_rows("A-A0A")), DIMENSION
    )
    assert collect_sorted_rows(streaks_df.select("period", "streak_number")) == [
        (1, 0),
        (3, 0),
        (4, 1),
        (5, 2),
    ]


def test_finds_overlapping_versions(frame):
    versions = [
        ("fine", "A", 1, 2),
        ("fine", "B", 3, None),
        ("shared", "A", 1, 2),
        ("shared", "B", 2, 3),
    ]
    versions += [("unclosed", "A", 1, None), ("unclosed", "B", 5, 6)]
    overlaps_df = scd2.find_overlapping_versions(
        frame(SCD2_SCHEMA, versions), DIMENSION
    )
    assert collect_sorted_rows(overlaps_df.select("key", "start")) == [
        ("shared", 1),
        ("unclosed", 1),
    ]


def test_lookup_does_not_drop_or_duplicate_facts(frame):
    history_df = frame(SCD2_SCHEMA, [("k", "A", 2, 3), ("k", "B", 5, None)])
    facts_df = frame(
        "id int, key string, at int",
        [(n, "k", n) for n in range(1, 7)] + [(7, None, 2), (8, "k", None)],
    )
    enriched_df = scd2.scd2_lookup(facts_df, history_df, DIMENSION, "at", ["id"])
    assert [
        value for _, value in collect_sorted_rows(enriched_df.select("id", "value"))
    ] == [None, *"AA", None, *"BB", None, None]


@pytest.mark.parametrize("period", [1, 3, 5])
def test_replaying_change_feed_restores_each_snapshot(frame, period):
    rows = make_input_rows(*HISTORY_PATTERNS)
    restored_df = snapshots.apply_changes(
        snapshots.change_feed(frame(INPUT_SCHEMA, rows), DIMENSION), DIMENSION, period
    )
    assert collect_sorted_rows(restored_df.select("key", "value")) == in_order(
        (k, v) for k, p, v in rows if p == period
    )


def test_scd_types_0_1_and_3(frame):
    input_df = frame(INPUT_SCHEMA, make_input_rows("-0A", "AAA", "ABA", "BB0"))
    scd0_df = snapshots.scd0(input_df, DIMENSION)
    scd1_df = snapshots.scd1(input_df, DIMENSION)
    assert [row[1:] for row in collect_sorted_rows(scd0_df)] == [
        (2, None, True),
        (1, "A", False),
        (1, "A", True),
        (1, "B", True),
    ]
    assert [row[2] for row in collect_sorted_rows(scd1_df)] == ["A", "A", "A", None]
    assert collect_sorted_rows(snapshots.scd3(input_df, DIMENSION)) == [
        ("-0A", 2, None, "A", 3),
        ("AAA", 1, "A", "A", None),
        ("ABA", 1, "A", "A", 3),
        ("BB0", 1, "B", None, 3),
    ]


def test_latest_snapshot_is_selected_per_table_not_per_key(frame):
    input_df = frame(INPUT_SCHEMA, make_input_rows("AB-A", "A--A"))
    assert collect_sorted_rows(
        snapshots.get_latest_snapshot(input_df, "period", as_of=3)
    ) == [("AB-A", 2, "B")]
    assert (
        collect_sorted_rows(snapshots.get_latest_snapshot(input_df, "period", as_of=0))
        == []
    )
