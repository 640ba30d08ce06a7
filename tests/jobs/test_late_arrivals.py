"""Tests for incremental daily loads with late-arriving, incomplete or expired input."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chronomart.discovery import read_job_sql
from chronomart.errors import MissingInput
from chronomart.operators.scd2 import scd2_lookup
from chronomart.operators.skew import HotKeys
from chronomart.plans.activity.loads import users_cumulative_activity
from chronomart.plans.activity.restatement import users_late_events_restatement
from chronomart.plans.actors import model as actors
from chronomart.plans.actors.replay import actors_history_replay
from chronomart.plans.daily_facts import merge_facts
from chronomart.plans.facts import late_dimensions
from chronomart.plans.facts.enrichment import facts_denormalize
from chronomart.plans.facts.late_dimensions import facts_late_dimension_repair
from chronomart.plans.facts.normalization import facts_normalize
from chronomart.plans.logs.loads import facts_from_logs
from chronomart.plans.logs.retention import facts_outlive_logs
from chronomart.plans.quality.gates import daily_loads_gated
from chronomart.plans.users.bitemporal import (
    user_history_as_known,
    user_scd2_bitemporal,
)
from chronomart.sources.tables import Table, TableSpec
from tests.building import list_data_files, stored_tables
from tests.comparison import assert_same_table, collect_sorted_rows, run_sql


def on(day: int) -> date:
    return date(2024, 3, day)


def at(day: int) -> datetime:
    return datetime(2024, 3, day)


def login(event_id, day, received=None, user=1):
    timestamps = {"event_time": at(day), "received_at": at(received or day)}
    return {"event_id": event_id, "user_id": user, "event_type": "login", **timestamps}


def make_dump_row(day, country="Here", user=1):
    return {"user_id": user, "snapshot_date": on(day), "country": country}


def make_log_row(action_id, day, received=None):
    message = f'{{"ACT":"run","TS":"{at(day)}"}}'
    return {
        "rec_id": 100 * action_id + day,
        "rcv_ts": at(received or day),
        "txn_id": action_id,
        "uid": 1,
        "msg": message,
    }


def test_facts_persist_after_log_expiry_and_retries_are_deduplicated_across_windows(
    spark, sources, warehouse_dir
):
    facts_from_logs(
        spark, sources(raw_logs=[make_log_row(1, 1), make_log_row(2, 2)]), warehouse_dir
    )
    files_before = list_data_files(warehouse_dir)
    next_source_dir = sources(
        raw_logs=[
            make_log_row(2, 2),
            make_log_row(2, 3),
            make_log_row(3, 3),
            make_log_row(4, 4),
        ]
    )
    facts = facts_from_logs(spark, next_source_dir, warehouse_dir, on(3), on(4))
    assert collect_sorted_rows(facts.select("action_id", "occurred_at")) == [
        (1, at(1)),
        (2, at(2)),
        (3, at(3)),
    ]
    assert files_before < list_data_files(warehouse_dir)


def test_crash_during_partition_replacement_loses_no_facts(
    spark, sources, warehouse_dir, monkeypatch
):
    def delete_files_and_fail(table, *_):
        for file in list_data_files(table.folder.path):
            file.unlink()
        raise RuntimeError("made to fail")

    facts_from_logs(spark, sources(raw_logs=[make_log_row(1, 1)]), warehouse_dir)
    with monkeypatch.context() as patched, pytest.raises(
        RuntimeError, match="made to fail"
    ):
        patched.setattr(Table, "replace_partitions", delete_files_and_fail)
        facts_from_logs(
            spark, sources(raw_logs=[make_log_row(2, 1, received=9)]), warehouse_dir
        )
    assert not list_data_files(f"{warehouse_dir}/action_facts")
    facts = facts_from_logs(
        spark, sources(raw_logs=[make_log_row(3, 10)]), warehouse_dir
    )
    assert collect_sorted_rows(facts.select("action_id")) == [(1,), (2,), (3,)]


def test_expired_logs_are_purged_and_not_reloaded(spark, sources, warehouse_dir):
    source_dir = sources(
        raw_logs=[make_log_row(1, 3), make_log_row(2, 4), make_log_row(1, 18)]
    )
    for _ in range(2):
        facts = facts_outlive_logs(spark, source_dir, warehouse_dir).select(
            "action_id", "occurred_at", "log_expired"
        )
        assert collect_sorted_rows(facts) == [(1, at(3), True), (2, at(4), False)]
        assert sorted(
            stored_tables(warehouse_dir)["retained_logs"]["rcv_ts"].to_pylist()
        ) == [at(4), at(18)]


def test_denormalized_fact_windows_can_be_loaded_in_any_order(
    spark, sources, warehouse_dir
):
    events = [login(1, 1), login(1, 2), login(2, 3)]
    source_dir = sources(
        user_events=events,
        user_snapshots=[make_dump_row(1), make_dump_row(3, "There")],
        campaigns=[],
    )
    facts_denormalize(spark, source_dir, warehouse_dir, on(2), on(4))
    last_day_files = list_data_files(
        f"{warehouse_dir}/wide_event_facts/event_date={on(3)}"
    )
    facts = facts_denormalize(spark, source_dir, warehouse_dir, on(1), on(2))
    assert collect_sorted_rows(facts.select("event_id", "event_time", "country")) == [
        (1, at(1), "Here"),
        (2, at(3), "There"),
    ]
    assert last_day_files and last_day_files < list_data_files(warehouse_dir)


def test_late_snapshot_repairs_only_affected_partitions(spark, sources, warehouse_dir):
    def run_load(snapshots):
        arrival = {"delivery_id": 1, "snapshot_date": on(2), "arrived_at": at(20)}
        events = [login(day, day) for day in (1, 2, 3)]
        source_dir = sources(
            user_events=events, user_snapshots=snapshots, user_dump_arrivals=[arrival]
        )
        facts = facts_late_dimension_repair(spark, source_dir, warehouse_dir, [on(10)])
        return collect_sorted_rows(
            facts.select("event_id", "country", "first_dimension_date", "was_repaired")
        )

    run_load([make_dump_row(1), make_dump_row(3)])
    files_before = list_data_files(warehouse_dir)
    repaired = run_load([make_dump_row(1), make_dump_row(2, None), make_dump_row(3)])
    assert repaired == [
        (1, "Here", on(1), False),
        (2, None, on(1), True),
        (3, "Here", on(3), False),
    ]
    assert {
        file.parent.name for file in files_before - list_data_files(warehouse_dir)
    } == {f"event_date={on(2)}"}


def test_lookups_join_collapsed_snapshots_to_affected_facts_only(
    shuffling_spark, sources, monkeypatch
):
    def spy_scd2_lookup(facts, history, *args):
        join_input_counts.append((facts.count(), history.count()))
        return scd2_lookup(facts, history, *args)

    join_input_counts = []
    monkeypatch.setattr(late_dimensions, "scd2_lookup", spy_scd2_lookup)
    source_dir = sources(
        user_events=[login(day, day) for day in range(1, 10)],
        user_snapshots=[
            make_dump_row(day, "There" if day == 5 else "Here") for day in range(2, 9)
        ],
        user_dump_arrivals=[
            {"delivery_id": 1, "snapshot_date": on(5), "arrived_at": at(20)}
        ],
    )
    facts = facts_late_dimension_repair(
        shuffling_spark, source_dir, load_cutoffs=[on(15)]
    )
    assert collect_sorted_rows(
        facts.select("event_id", "country", "dimension_date", "first_dimension_date")
    ) == [
        (1, None, None, None),
        *((day, "Here", on(day), on(day)) for day in (2, 3, 4)),
        (5, "There", on(5), on(4)),
        *((day, "Here", on(day), on(day)) for day in (6, 7, 8)),
        (9, "Here", on(8), on(8)),
    ]
    assert join_input_counts == [(9, 2), (2, 1), (0, 3)]


def test_duplicate_user_in_snapshot_does_not_duplicate_facts_or_mask_later_snapshots(
    spark, sources
):
    snapshots = [
        make_dump_row(1),
        make_dump_row(2),
        make_dump_row(2, "There"),
        make_dump_row(3),
    ]
    source_dir = sources(
        user_events=[login(2, 2), login(3, 3)],
        user_snapshots=snapshots,
        user_dump_arrivals=[],
    )
    facts = facts_late_dimension_repair(spark, source_dir, load_cutoffs=[])
    assert collect_sorted_rows(facts.select("event_id", "dimension_date")) == [
        (2, on(2)),
        (3, on(3)),
    ]
    assert collect_sorted_rows(facts.filter("event_id = 3").select("country")) == [
        ("Here",)
    ]


def test_merge_keeps_earliest_arrival_and_rewrites_only_affected_partitions(
    frame, warehouse
):
    spec = TableSpec("facts", "id int, arrived int, day int", "day")
    table = warehouse.table(spec)
    table.rebuild(frame(spec.columns, [(1, 5, 1), (2, 5, 2), (3, 5, None)]))
    second_day_files = list_data_files(f"{table.folder.path}/day=2")
    merge_facts(
        table,
        frame(spec.columns, [(1, 4, 3), (2, 6, 4), (4, 6, None)]),
        "id",
        ["arrived"],
    )
    assert collect_sorted_rows(table.read()) == [
        (1, 4, 3),
        (2, 5, 2),
        (3, 5, None),
        (4, 6, None),
    ]
    assert second_day_files and second_day_files < list_data_files(table.folder.path)


def test_late_event_restates_daily_snapshots_from_event_date_onward(
    spark, sources, warehouse_dir
):
    users_late_events_restatement(
        spark, sources(user_events=[login(1, 1)]), warehouse_dir, on(2), on(2)
    )
    first_day_files = list_data_files(
        f"{warehouse_dir}/all_users/snapshot_date={on(1)}"
    )
    source_dir = sources(
        user_events=[login(2, 2, received=3), login(3, 3, received=2, user=2)]
    )
    assert collect_sorted_rows(
        users_late_events_restatement(spark, source_dir, warehouse_dir, on(2), on(3))
    ) == [
        (1, on(1), [on(1)], 0, 0, 0),
        (1, on(2), [on(1), on(2)], 0, 0, 1),
        (1, on(3), [on(1), on(2)], 1, 1, 1),
        (2, on(3), [on(3)], 0, 1, 1),
    ]
    assert first_day_files and first_day_files < list_data_files(warehouse_dir)


def test_restatement_writes_no_partial_snapshots_before_first_partition(
    spark, sources, warehouse_dir
):
    users_cumulative_activity(
        spark, sources(user_events=[login(1, 1)]), warehouse_dir, on(5)
    )
    late_source_dir = sources(user_events=[login(2, 2, received=9, user=2)])
    users = users_late_events_restatement(
        spark, late_source_dir, warehouse_dir, on(5), on(5)
    )
    assert collect_sorted_rows(users.select("snapshot_date", "user_id")) == [
        (on(4), 1),
        (on(4), 2),
        (on(5), 1),
        (on(5), 2),
    ]


def test_bitemporal_history_retains_superseded_versions_for_as_of_queries(
    spark, sources, warehouse_dir
):
    late_arrival = {"delivery_id": 1, "snapshot_date": on(2), "arrived_at": at(9)}
    source_dir = sources(
        user_snapshots=[make_dump_row(1), make_dump_row(2, "There"), make_dump_row(3)],
        user_dump_arrivals=[late_arrival],
    )
    columns = ("start_date", "known_from", "known_to", "end_date", "country")
    initial_history = user_scd2_bitemporal(
        spark, source_dir, warehouse_dir, arrived_before=on(9)
    )
    assert collect_sorted_rows(initial_history.select(*columns)) == [
        (on(1), at(2), None, None, "Here")
    ]
    assert collect_sorted_rows(
        user_scd2_bitemporal(spark, source_dir, warehouse_dir).select(*columns)
    ) == [
        (on(1), at(2), at(9), None, "Here"),
        (on(1), at(9), None, on(1), "Here"),
        (on(2), at(9), None, on(2), "There"),
        (on(3), at(9), None, None, "Here"),
    ]
    as_of_history = user_history_as_known(spark, "no-sources", warehouse_dir, on(8))
    assert collect_sorted_rows(as_of_history.select("start_date", "end_date")) == [
        (on(1), None)
    ]


def test_replay_restarts_from_year_with_late_credits_or_incomplete_write(
    spark, sources, warehouse_dir
):
    def replay(*years):
        credits = [
            {
                "actorid": "x",
                "actor": "X",
                "year": year,
                "rating": 9.0,
                "filmid": str(year),
            }
            for year in years
        ]
        replayed = actors_history_replay(
            spark, sources(actor_films=credits), warehouse_dir, years_per_run=1
        )
        return collect_sorted_rows(
            replayed.select("current_year", F.size("films"), "start_year", "end_year")
        )

    assert replay(1980, 1982) == [
        (1980, 1, 1980, 1980),
        (1981, 1, 1981, 1981),
        (1982, 2, 1982, 1982),
    ]
    Path(warehouse_dir, "actor_history", "current_year=1980", "_SUCCESS").unlink()
    files_before = list_data_files(warehouse_dir)
    assert replay(1980, 1981, 1982) == [(1980 + n, n + 1, 1980, 1982) for n in range(3)]
    assert files_before & list_data_files(warehouse_dir) == list_data_files(
        f"{warehouse_dir}/actors/current_year=1980"
    )


def test_hot_key_actor_snapshots_are_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    credits = session.range(3000).selectExpr(
        "if(id % 3 = 0, 'star', string(id)) AS actorid",
        "int(1970 + id % 20) AS year",
        *(f"string(id) AS {name}" for name in ("actor", "film", "filmid")),
        *("1 AS votes", "float(id % 10) AS rating"),
    )
    snapshots = actors.build_all_snapshots(credits, 1990, HotKeys(credits, ["actorid"]))
    assert collect_sorted_rows(snapshots) == collect_sorted_rows(
        actors.build_all_snapshots(credits, 1990)
    )
    hot_key_partitions = (
        snapshots.select("actor_id", F.spark_partition_id())
        .filter("actor_id = 'star'")
        .distinct()
    )
    assert hot_key_partitions.count() >= 5


def test_rejected_and_blocked_dates_are_loaded_once_inputs_are_complete(
    spark, sources, warehouse_dir
):
    def run_load(*users_per_day):
        snapshots = [
            make_dump_row(day, user=user)
            for day, n_users in enumerate(users_per_day, start=1)
            for user in range(n_users)
        ]
        source_dir = sources(
            user_snapshots=snapshots, user_events=[login(day, day) for day in (1, 2, 3)]
        )
        report = daily_loads_gated(spark, source_dir, warehouse_dir, on(1), on(4))
        return source_dir, [row[2:] for row in collect_sorted_rows(report)]

    incomplete_source_dir, report = run_load(3, 1, 3)
    loaded = ("loaded", 3, 1)
    underfilled, blocked, missing = (
        (status, 0, 0) for status in ("underfilled", "blocked", "missing")
    )
    assert report == [
        loaded,
        underfilled,
        blocked,
        missing,
        loaded,
        underfilled,
        loaded,
        missing,
    ]
    files_before = list_data_files(warehouse_dir)
    assert len({file.parent for file in files_before}) == 3
    with pytest.raises(MissingInput, match="user_events is missing"):
        users_cumulative_activity(
            spark, incomplete_source_dir, warehouse_dir, on(4), require_inputs=True
        )

    assert run_load(3, 3, 3)[1] == [
        loaded,
        ("loaded", 3, 2),
        ("loaded", 3, 3),
        missing,
        loaded,
        loaded,
        loaded,
        missing,
    ]
    assert files_before < list_data_files(warehouse_dir)


def test_normalized_facts_round_trip_with_stable_surrogate_keys(
    shuffling_spark, awkward_dir, sources, warehouse_dir
):
    first_load = run_sql(
        "SELECT * FROM game_details WHERE loaded_at < TIMESTAMP '2022-01-01'",
        awkward_dir,
    )
    member_columns = (
        "member_key",
        "member_load",
        "player_id",
        "player_name",
        "team_id",
        "team_abbreviation",
    )
    first_source_dir = sources(game_details=first_load.to_pylist())
    initial_members = collect_sorted_rows(
        facts_normalize(shuffling_spark, first_source_dir, warehouse_dir).select(
            *member_columns
        )
    )
    facts = facts_normalize(shuffling_spark, awkward_dir, warehouse_dir)

    expected = run_sql(
        read_job_sql(facts_normalize, "lines_with_member_loads"), awkward_dir
    )
    assert_same_table(facts.drop("member_key").toArrow(), expected)
    all_members = sorted(
        {*initial_members, *collect_sorted_rows(facts.select(*member_columns))}
    )
    assert (
        len(all_members)
        == len({row[0] for row in all_members})
        == len({row[2:] for row in all_members})
    )
    load_numbers = [row[1] for row in all_members]
    assert load_numbers == sorted(load_numbers) and set(load_numbers) == {1, 2}
