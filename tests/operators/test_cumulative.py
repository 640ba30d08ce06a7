from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chronomart.operators import cumulative
from chronomart.operators.cumulative import AttributePolicy, CumulativeTableSpec
from tests.comparison import in_order, collect_sorted_rows

CUMULATION = CumulativeTableSpec(
    ["league", "name"], "year", "history", attributes=["country"], totals=["games"]
)
INPUT_SCHEMA = "league int, name string, year int, country string, games bigint, history array<struct<pts: float>>"
SNAPSHOT_COLUMNS = [
    "league",
    "name",
    "year",
    "country",
    "games",
    "history.pts",
    "is_active",
]


def make_input_row(name, year, pts, country=None):
    return 1, name, year, country, 10, [{"pts": pts}]


@pytest.fixture
def entries(frame):
    rows = [
        make_input_row("a", 2000, 10, "X"),
        make_input_row("a", 2001, 16, "Z"),
        make_input_row("a", 2002, 25, "Y"),
        make_input_row("b", 2000, 20),
    ]
    return frame(
        INPUT_SCHEMA,
        [
            *rows,
            make_input_row("c", 2000, 0, "X"),
            make_input_row("c", 2002, 12),
            make_input_row("d", 2002, None),
        ],
    )


def test_snapshot_carries_forward_inactive_entities(entries):
    assert collect_sorted_rows(
        cumulative.build_snapshot_at(entries, CUMULATION, 2002).select(SNAPSHOT_COLUMNS)
    ) == [
        (1, "a", 2002, "Y", 30, [10, 16, 25], True),
        (1, "b", 2002, None, 10, [20], False),
        (1, "c", 2002, "X", 20, [0, 12], True),
        (1, "d", 2002, None, 10, [None], True),
    ]


@pytest.mark.parametrize(
    ("policy", "countries"),
    [(AttributePolicy.LATEST, "XZY"), (AttributePolicy.GREATEST, "ZZZ")],
)
def test_attribute_policies(entries, policy, countries):
    snapshots_df = cumulative.backfill(
        entries, CUMULATION, 2002, attributes=policy
    ).filter("name = 'a'")
    assert (
        "".join(
            country
            for _, country in collect_sorted_rows(
                snapshots_df.select("year", "country")
            )
        )
        == countries
    )


def test_backfill_keeps_entities_but_not_history_from_before_first_period(entries):
    assert collect_sorted_rows(
        cumulative.backfill(entries, CUMULATION, last=2001, first=2001).select(
            SNAPSHOT_COLUMNS
        )
    ) == [
        (1, "a", 2001, "Z", 10, [16], True),
        (1, "b", 2001, None, 0, [], False),
        (1, "c", 2001, "X", 0, [], False),
    ]


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.tuples(st.sampled_from("abcdefgh"), st.integers(1, 3)),
        st.tuples(st.sampled_from([None, 0.0, 7.5]), st.sampled_from([None, "X", "Y"])),
        min_size=10,
    )
)
def test_backfill_snapshot_and_incremental_builds_match_python_reference(frame, facts):
    input_df = frame(
        INPUT_SCHEMA, [make_input_row(*key, *values) for key, values in facts.items()]
    )
    expected = []
    for name in {name for name, _ in facts}:
        country, history = None, []
        for year in (1, 2, 3):
            if (name, year) in facts:
                history = [*history, facts[name, year][0]]
                country = facts[name, year][1] or country
            if history:
                expected.append(
                    (
                        1,
                        name,
                        year,
                        country,
                        10 * len(history),
                        history,
                        (name, year) in facts,
                    )
                )
    incremental_df = frame(INPUT_SCHEMA, [])
    for year in (1, 2, 3):
        incremental_df = cumulative.build_next_snapshot(
            incremental_df, input_df.filter(F.col("year") == year), CUMULATION
        )

    expected_latest = in_order(row for row in expected if row[2] == 3)
    assert collect_sorted_rows(
        cumulative.backfill(input_df, CUMULATION, 3).select(SNAPSHOT_COLUMNS)
    ) == in_order(expected)
    assert (
        collect_sorted_rows(
            cumulative.build_snapshot_at(input_df, CUMULATION, 3).select(
                SNAPSHOT_COLUMNS
            )
        )
        == expected_latest
    )
    assert (
        collect_sorted_rows(incremental_df.select(SNAPSHOT_COLUMNS)) == expected_latest
    )


def test_period_spine_starts_at_later_of_first_seen_and_first_period(entries):
    spine_df = cumulative.build_period_spine(
        entries.filter("name > 'a'"), ["name"], "year", 2001, 2001
    )
    assert collect_sorted_rows(spine_df) == [
        ("b", 2001, 2000, False),
        ("c", 2001, 2000, False),
    ]


def test_top_improvers_ranks_nulls_first_and_treats_zero_baseline_as_one(entries):
    top_df = cumulative.top_improvers(
        cumulative.build_snapshot_at(entries, CUMULATION, 2002),
        ["name"],
        "history",
        "pts",
        3,
    )
    assert collect_sorted_rows(top_df.select("position", "name", "ratio")) == [
        (1, "d", None),
        (2, "c", 12.0),
        (3, "a", 2.5),
    ]


def test_top_improvers_can_skip_null_ratios(entries):
    snapshot_df = cumulative.build_snapshot_at(entries, CUMULATION, 2002)
    top_df = cumulative.top_improvers(
        snapshot_df, ["name"], "history", "pts", 1, skip_unknown=True
    )
    assert collect_sorted_rows(top_df) == [(1, "c", 0, 12, 12.0)]


def test_prune_entities_keeps_entity_at_inactivity_limit(frame):
    snapshot_df = frame("id int, idle int", [(1, 30), (2, 31), (3, 0)])
    deleted_df = frame("id int", [(3,), (3,), (9,)])
    assert collect_sorted_rows(
        cumulative.prune_entities(snapshot_df, deleted_df, ["id"], "idle", 30)
    ) == [(1, 30)]
