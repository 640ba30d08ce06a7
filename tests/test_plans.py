"""Check that physical query plans will scale to large inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from chronomart.discovery import discover_all_jobs
from chronomart.plans.players import model
from chronomart.sources.inputs import read_source
from chronomart.sources.warehouse import Warehouse
from tests.building import writes_to_warehouse
from tests.comparison import collect_sorted_rows

JOBS = discover_all_jobs()

# These jobs are iterative, so the returned DataFrame's plan covers only the final step.
ITERATIVE_JOBS = {
    "actor_separation",
    "graph_player_pagerank",
    "graph_teammate_components",
    "player_points_forecast",
    "user_churn_model",
    "user_identity_clusters",
}
SINGLE_PLAN_JOBS = [
    name
    for name, job in JOBS.items()
    if not writes_to_warehouse(job) and name not in ITERATIVE_JOBS
]


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def job_plan(shuffling_spark, awkward_dir, plan_of):
    return lambda name: plan_of(JOBS[name](shuffling_spark, awkward_dir))


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize("name", SINGLE_PLAN_JOBS)
def test_jobs_avoid_keyless_joins_and_python_udfs(job_plan, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", job_plan(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "game_details_dedup",
        "player_career_summary",
        "player_season_spine",
        "players_history_unnest",
        "players_top_improvers",
        "user_scd0",
        "user_scd1",
    ],
)
def test_per_entity_jobs_use_partial_aggregation_and_one_shuffle(job_plan, name):
    plan = job_plan(name)
    assert count_shuffles(plan) == 1
    assert "partial_" in plan


@pytest.mark.parametrize("name", ["user_change_streaks", "user_scd3"])
def test_history_jobs_shuffle_bitmaps_and_intervals_instead_of_snapshot_rows(
    job_plan, name
):
    plan = job_plan(name)
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\nInput .*", plan, re.MULTILINE)
    assert len(shuffle_inputs) == 2
    assert "partial_bit_or" in plan
    assert not any("snapshot_date" in columns for columns in shuffle_inputs)


def test_backfill_uses_one_shuffle_and_no_join(spark, awkward_dir, plan_of):
    plan = plan_of(
        model.build_backfill_snapshots(
            read_source(spark, awkward_dir, "player_seasons"), 1996, 2022
        )
    )
    assert count_shuffles(plan) == 1
    assert "Join" not in plan


def test_incremental_load_does_not_shuffle_bucketed_snapshot(
    shuffling_spark, awkward_dir, warehouse_dir, plan_of
):
    seasons_df = read_source(shuffling_spark, awkward_dir, "player_seasons")
    players_table = Warehouse(shuffling_spark, warehouse_dir).snapshots(
        model.PLAYERS, buckets=3
    )
    players_table.store(
        2000, players_table.align(model.build_snapshot(seasons_df, 2000))
    )
    entries_df = players_table.align(
        model.season_entries(seasons_df.where("season = 2001"))
    )
    plan = plan_of(model.next_snapshot(players_table.snapshot(2000), entries_df))
    assert "Bucketed: true" in plan
    assert count_shuffles(plan) == count_shuffles(plan_of(entries_df))
    assert not [
        table for table in shuffling_spark.catalog.listTables() if not table.isTemporary
    ]


@pytest.mark.parametrize(
    "name", ["players_history_unnest", "players_top_improvers", "player_career_summary"]
)
def test_reports_on_stored_snapshot_need_no_shuffle(
    spark, awkward_dir, warehouse, warehouse_dir, plan_of, name
):
    snapshot_df = model.build_snapshot(
        read_source(spark, awkward_dir, "player_seasons"), 2001
    )
    warehouse.snapshots(model.PLAYERS).store(2001, snapshot_df)
    report_df = JOBS[name](spark, "no-sources", warehouse_dir, 2001)
    assert count_shuffles(plan_of(report_df)) == 0
    assert collect_sorted_rows(report_df) == collect_sorted_rows(
        JOBS[name](spark, awkward_dir, season=2001)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(job_plan):
    assert "LessThanOrEqual(season,2001)" in job_plan("players_top_improvers")
    assert "college" not in job_plan("players_top_improvers")
    assert re.search(
        r"PushedFilters: .*LessThan\(event_time.*In\(event_type",
        job_plan("cohort_retention"),
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_id",
        job_plan("bounded_window_metrics"),
    )


def test_top_n_limits_are_applied_before_shuffle(job_plan):
    assert "TakeOrderedAndProject" in job_plan("players_top_improvers")
    assert re.search(r"row_number\(\), 3, Partial", job_plan("graph_top_neighbors"))
