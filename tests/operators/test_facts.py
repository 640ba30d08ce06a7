from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from chronomart.operators.calendar import filter_time_window
from chronomart.operators.cube import check_additivity, build_metric_cube
from chronomart.operators.funnel import join_subsequent_events, compute_funnel_depth
from chronomart.operators.merge import build_master_records, upsert
from tests.comparison import in_order, collect_sorted_rows

MAX_GAP = timedelta(minutes=5)
NOON = datetime(2024, 1, 1, 12)


@pytest.fixture(scope="module")
def events():
    """Generate events with frequent timestamp ties and gaps of exactly ``MAX_GAP``, plus a burst from user 0."""
    rng = Random(11)
    regular_events = [
        (rng.randrange(4), NOON + rng.randrange(150) * MAX_GAP / 3) for _ in range(800)
    ]
    burst_events = [(0, NOON + timedelta(seconds=rng.randrange(3))) for _ in range(400)]
    return [
        (event_id, user, event_time, rng.randrange(4))
        for event_id, (user, event_time) in enumerate(regular_events + burst_events)
    ]


def find_next_step_events(event, events):
    _, user, event_time, step = event
    return [
        other
        for other in events
        if other[1] == user
        and other[3] == step + 1
        and event_time < other[2] <= event_time + MAX_GAP
    ]


def test_funnel_depth_matches_brute_force(frame, shuffling_spark, events):
    depth_by_event = {}
    for event in sorted(events, key=lambda event: -event[3]):
        depth_by_event[event] = 1 + max(
            (depth_by_event[other] for other in find_next_step_events(event, events)),
            default=0,
        )
    events_df = frame(
        "id int, user int, at timestamp_ntz, step int", events, shuffling_spark
    )
    result_df = compute_funnel_depth(
        events_df, ["user"], "id", "at", [F.col("step") == n for n in range(4)], MAX_GAP
    )
    expected = [(event[0], depth_by_event[event]) for event in events if event[3] == 0]
    assert {depth for _, depth in expected} == {1, 2, 3, 4}
    assert collect_sorted_rows(result_df.select("id", "depth")) == expected


def test_join_subsequent_events_returns_all_pairs_within_max_gap(
    frame, shuffling_spark, events
):
    events_df = frame(
        "id int, user int, at timestamp_ntz, step int", events, shuffling_spark
    )
    subsequent_df = events_df.filter("step = 1").selectExpr(
        "user", "id AS effect", "at AS then"
    )
    result_df = join_subsequent_events(
        events_df.filter("step = 0"),
        subsequent_df,
        ["user"],
        "id",
        "at",
        "then",
        MAX_GAP,
    )
    expected = [
        (event[0], other[0])
        for event in events
        if event[3] == 0
        for other in find_next_step_events(event, events)
    ]
    assert collect_sorted_rows(result_df.select("id", "effect")) == expected


def test_time_window_includes_start_and_excludes_end(frame):
    df = frame(
        "at timestamp_ntz", [(datetime(2024, 1, day),) for day in (1, 2, 3)] + [(None,)]
    )
    assert collect_sorted_rows(
        filter_time_window(df, "at", date(2024, 1, 2), date(2024, 1, 3))
    ) == [(datetime(2024, 1, 2),)]


@pytest.mark.parametrize(
    ("start", "end"), [(None, NOON), (NOON, None), (NOON, NOON.date())]
)
def test_time_window_rejects_missing_or_reversed_bounds(frame, start, end):
    with pytest.raises(ValueError, match="window"):
        filter_time_window(frame("at timestamp_ntz", []), "at", start, end)


def test_cube_distinct_counts_are_exact_for_sparse_ids(frame):
    rng = Random(13)
    users = [None] * 5000 + [rng.getrandbits(62) for _ in range(9000)]
    rows = [
        (rng.choice(["x", None]), rng.randrange(3), rng.choice(users), 2)
        for _ in range(30_000)
    ]
    users_by_cell = defaultdict(list)
    for a, b, user, _ in rows:
        for cell in ((a, b, 0), (a, None, 1), (None, b, 2), (None, None, 3)):
            users_by_cell[cell].append(user)
    cube_df = build_metric_cube(
        frame("a string, b int, user bigint, n int", rows),
        ["a", "b"],
        {"n": F.col("n")},
        "user",
    )
    assert collect_sorted_rows(cube_df) == in_order(
        (*cell, 2 * len(cell_users), len(set(cell_users) - {None}))
        for cell, cell_users in users_by_cell.items()
    )


def test_dimension_is_additive_unless_entity_has_multiple_values(frame):
    df = frame(
        "user int, device string, country string",
        [(1, "tv", None), (1, None, None), (2, "tv", "X")],
    )
    assert collect_sorted_rows(check_additivity(df, "user", ["device", "country"])) == [
        ("country", 2, 2, 2, 0, True),
        ("device", 2, 3, 2, 1, False),
    ]


def test_upsert_applies_source_nulls_and_is_idempotent(frame):
    source_df = frame("id int, v string", [(2, None), (3, "new")])
    merged_df = upsert(
        frame("id int, v string", [(1, "old"), (2, "old")]), source_df, ["id"]
    )
    assert collect_sorted_rows(merged_df) == [
        (1, "old", "kept"),
        (2, None, "updated"),
        (3, "new", "inserted"),
    ]
    target_df = merged_df.drop("merge_action")
    assert collect_sorted_rows(
        upsert(target_df, source_df, ["id"]).drop("merge_action")
    ) == collect_sorted_rows(target_df)


def test_master_record_fills_missing_values_by_source_priority(frame):
    candidates = [(1, 3, " ", None), (1, 2, " second ", ""), (1, 1, "third", None)]
    master_df = build_master_records(
        frame("id int, trust int, a string, b string", candidates),
        ["id"],
        ["a", "b"],
        ["trust"],
    )
    assert collect_sorted_rows(master_df) == [(1, " second ", None)]
