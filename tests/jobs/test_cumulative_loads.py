"""Tests for cumulative and SCD Type 2 loads: reads, writes, input validation and resuming."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest
from chronomart.errors import ConstraintViolation, MissingInput, MissingSnapshot
from chronomart.operators.quality import diff_tables
from chronomart.plans.activity.loads import (
    users_cumulative_activity,
    users_cumulative_prune,
)
from chronomart.plans.actors.loads import (
    actors_cumulative_backfill,
    actors_cumulative_load,
)
from chronomart.plans.players import loads, model
from chronomart.plans.players.history import PLAYER_HISTORY, player_scd_increment
from chronomart.plans.players.model import PLAYERS
from chronomart.plans.players.reports import players_history_unnest
from chronomart.plans.users.history import (
    USER_HISTORY,
    merge_dump,
    user_scd2_daily_merge,
)
from chronomart.sources.inputs import read_source
from tests.building import list_data_files
from tests.comparison import collect_sorted_rows


def played(player_name, season, pts, load_year=2022):
    return {
        "player_name": player_name,
        "season": season,
        "pts": pts,
        "loaded_at": datetime(load_year, 1, 1),
    }


SEASONS = [
    played("a", 2000, 10),
    played("a", 2001, 16),
    played("a", 2003, 25),
    played("b", 2000, 20),
]
SUMMARY_COLUMNS = [
    "player_name",
    "season_stats.pts",
    "scoring_class",
    "years_since_last_season",
]


@pytest.mark.parametrize("buckets", [None, 3])
def test_load_builds_on_previous_snapshot_without_rewriting_it(
    spark, sources, warehouse_dir, buckets
):
    loads.players_cumulative_load(
        spark, sources(player_seasons=SEASONS), warehouse_dir, 2001, buckets
    )
    files_before = list_data_files(warehouse_dir)
    incremental_dir = sources(
        player_seasons=[
            played("a", 2002, None),
            played("c", 2002, 21),
            played("x", 1999, 1),
        ]
    )
    snapshot_df = loads.players_cumulative_load(
        spark, incremental_dir, warehouse_dir, 2002, buckets
    )
    assert collect_sorted_rows(snapshot_df.select(SUMMARY_COLUMNS)) == [
        ("a", [10, 16, None], "bad", 0),
        ("b", [20], "good", 2),
        ("c", [21], "star", 0),
    ]
    assert files_before < list_data_files(warehouse_dir)


def test_load_raises_when_previous_snapshot_is_missing(spark, sources, warehouse_dir):
    source_dir = sources(player_seasons=SEASONS)
    loads.players_cumulative_replay(spark, source_dir, warehouse_dir, last_season=2001)
    with pytest.raises(MissingSnapshot, match="2002"):
        loads.players_cumulative_load(spark, source_dir, warehouse_dir, 2003)


@pytest.mark.parametrize(
    "load", [loads.players_cumulative_load, loads.players_cumulative_backfill]
)
def test_load_rejects_conflicting_rows_for_same_season(spark, sources, load):
    with pytest.raises(ConstraintViolation, match="repeated key"):
        load(spark, sources(player_seasons=[*SEASONS, played("a", 2001, 17)]))


def test_replay_resumes_from_partially_written_partition(spark, sources, warehouse_dir):
    source_dir = sources(player_seasons=SEASONS)
    loads.players_cumulative_replay(spark, source_dir, warehouse_dir, last_season=2002)
    incomplete_partition = Path(warehouse_dir, "players", "current_season=2002")
    (incomplete_partition / "_SUCCESS").unlink()
    uncommitted_files = list_data_files(incomplete_partition)
    committed_files = list_data_files(warehouse_dir) - uncommitted_files

    resumed_df = loads.players_cumulative_replay(
        spark, source_dir, warehouse_dir, last_season=2004, seasons_per_run=2
    )

    expected_df = model.build_cumulative_snapshots(
        read_source(spark, source_dir, "player_seasons"), 2004
    )
    assert collect_sorted_rows(resumed_df) == collect_sorted_rows(
        expected_df.select(resumed_df.columns)
    )
    assert committed_files < list_data_files(warehouse_dir)
    assert not uncommitted_files & list_data_files(warehouse_dir)


def test_restatement_matches_full_rebuild(spark, sources, warehouse, warehouse_dir):
    loads.players_late_rows_restatement(
        spark, sources(player_seasons=SEASONS), warehouse_dir, 2003
    )
    unaffected_files = list_data_files(f"{warehouse_dir}/players/current_season=2001")
    source_dir = sources(
        player_seasons=[
            *SEASONS,
            played("b", 2002, 11, 2024),
            played("z", 2003, 30, 2023),
        ]
    )

    report_df = loads.players_late_rows_restatement(
        spark, source_dir, warehouse_dir, 2003
    )

    assert collect_sorted_rows(report_df) == [
        ("b", 2002, 1, 2, "good", "average"),
        ("b", 2003, 1, 2, "good", "average"),
        ("z", 2003, 0, 1, None, "star"),
    ]
    rebuilt_df = model.build_cumulative_snapshots(
        read_source(spark, source_dir, "player_seasons"), 2003
    )
    assert diff_tables(warehouse.snapshots(PLAYERS).read(), rebuilt_df).isEmpty()
    assert unaffected_files and unaffected_files < list_data_files(warehouse_dir)

    restated_files = list_data_files(warehouse_dir)
    assert loads.players_late_rows_restatement(
        spark, source_dir, warehouse_dir, 2003
    ).isEmpty()
    assert list_data_files(warehouse_dir) == restated_files


def test_truncated_backfill_is_not_treated_as_full_history(
    spark, sources, warehouse_dir
):
    source_dir = sources(
        player_seasons=[
            played("a", 1995, 1),
            played("a", 2000, 2),
            played("a", 2001, 3, 2024),
        ]
    )
    loads.players_cumulative_backfill(spark, source_dir, warehouse_dir, 1996, 2001)
    with pytest.raises(MissingSnapshot):
        players_history_unnest(spark, source_dir, warehouse_dir)
    report_df = loads.players_late_rows_restatement(
        spark, source_dir, warehouse_dir, 2001
    )
    assert collect_sorted_rows(report_df) == [("a", 2001, 2, 3, "bad", "bad")]
    history_df = players_history_unnest(spark, source_dir, warehouse_dir)
    assert collect_sorted_rows(history_df.select("season")) == [
        (1995,),
        (2000,),
        (2001,),
    ]


def test_scd_increment_retains_previous_snapshot(
    spark, sources, warehouse, warehouse_dir
):
    player_scd_increment(spark, sources(player_seasons=SEASONS), warehouse_dir, 2002)
    inactive_df = (
        warehouse.snapshots(PLAYER_HISTORY)
        .read()
        .filter("player_name = 'b' AND NOT is_active")
    )
    assert collect_sorted_rows(
        inactive_df.select("start_season", "end_season", "current_season")
    ) == [
        (2001, 2001, 2001),
        (2001, 2002, 2002),
    ]


def test_actors_are_classified_by_all_films_and_keyed_by_id(
    spark, sources, warehouse_dir
):
    credits = [
        ("x", 1981, 9),
        ("x", 1981, 9),
        ("x", 1982, 6),
        ("y", 1981, 7),
        ("z", 1982, 9),
        ("z", 1982, None),
    ]
    rows = [
        {
            "actorid": actor_id,
            "actor": "Same Name",
            "year": year,
            "rating": rating,
            "filmid": f"f{9 - i}",
        }
        for i, (actor_id, year, rating) in enumerate(credits)
    ]
    actors_cumulative_backfill(
        spark,
        sources(actor_films=[r for r in rows if r["year"] == 1981]),
        warehouse_dir,
    )
    actors_df = actors_cumulative_load(
        spark,
        sources(actor_films=[r for r in rows if r["year"] == 1982]),
        warehouse_dir,
    )
    assert collect_sorted_rows(
        actors_df.select("actor_id", "films.filmid", "quality_class", "is_active")
    ) == [
        ("x", ["f8", "f9", "f7"], "good", True),
        ("y", ["f6"], "average", False),
        ("z", ["f4", "f5"], "star", True),
    ]


def make_dump_rows(*days):
    return [
        {"user_id": 1, "snapshot_date": date(2024, 1, day), "country": "Here"}
        for day in days
    ]


def test_daily_merge_resumes_from_stored_history_without_earlier_dumps(
    spark, sources, warehouse_dir
):
    user_scd2_daily_merge(
        spark, sources(user_snapshots=make_dump_rows(1, 2)), warehouse_dir
    )
    files_before = list_data_files(warehouse_dir)
    history_df = user_scd2_daily_merge(
        spark, sources(user_snapshots=make_dump_rows(3, 5)), warehouse_dir
    )
    assert collect_sorted_rows(history_df.select("start_date", "end_date")) == [
        (date(2024, 1, 1), date(2024, 1, 5))
    ]
    assert files_before < list_data_files(warehouse_dir)


def test_late_dump_splits_version_and_requires_subsequent_dumps(
    spark, sources, warehouse_dir
):
    user_scd2_daily_merge(
        spark, sources(user_snapshots=make_dump_rows(1, 2, 4)), warehouse_dir
    )
    late_rows = [{**make_dump_rows(3)[0], "country": "There"}]
    with pytest.raises(MissingInput, match="2024-01-04"):
        user_scd2_daily_merge(spark, sources(user_snapshots=late_rows), warehouse_dir)
    history_df = user_scd2_daily_merge(
        spark,
        sources(user_snapshots=make_dump_rows(1, 2, 4, 5) + late_rows),
        warehouse_dir,
    )
    assert sorted(
        (row.start_date.day, row.end_date.day, row.country)
        for row in history_df.collect()
    ) == [
        (1, 2, "Here"),
        (3, 3, "There"),
        (4, 5, "Here"),
    ]


def test_merge_dump_is_idempotent_and_requires_previous_snapshot(
    spark, sources, warehouse, warehouse_dir
):
    merged_rows = collect_sorted_rows(
        user_scd2_daily_merge(
            spark, sources(user_snapshots=make_dump_rows(1, 2)), warehouse_dir
        )
    )
    history_table = warehouse.snapshots(USER_HISTORY)
    dump_dates = [date(2024, 1, day) for day in (1, 2, 3, 4)]
    dumps_df = read_source(
        spark, sources(user_snapshots=make_dump_rows(1, 2, 3, 4)), "user_snapshots"
    )
    merge_dump(history_table, dumps_df, dump_dates, dump_dates[1])
    assert collect_sorted_rows(history_table.snapshot(dump_dates[1])) == merged_rows
    with pytest.raises(MissingSnapshot, match="2024-01-03"):
        merge_dump(history_table, dumps_df, dump_dates, dump_dates[3])


@pytest.mark.parametrize("buckets", [None, 2])
def test_pruned_users_are_not_carried_forward(spark, sources, warehouse_dir, buckets):
    last_logins = {
        1: datetime(2024, 3, 1),
        2: datetime(2024, 3, 1),
        3: datetime(2024, 1, 1),
    }
    source_dir = sources(
        user_events=[
            {"user_id": user_id, "event_type": "login", "event_time": ts}
            for user_id, ts in last_logins.items()
        ],
        user_deletions=[{"user_id": 2, "requested_at": datetime(2024, 2, 1)}],
    )
    assert (
        users_cumulative_activity(
            spark, source_dir, warehouse_dir, date(2024, 3, 2), buckets
        ).count()
        == 3
    )
    users_cumulative_prune(spark, source_dir, warehouse_dir, date(2024, 3, 2))
    next_day_df = users_cumulative_activity(
        spark, source_dir, warehouse_dir, date(2024, 3, 3)
    )
    assert collect_sorted_rows(next_day_df.select("user_id", "days_since_active")) == [
        (1, 2)
    ]
