"""Tests that jobs expanding entries into snapshots keep task size bounded by adding tasks as input grows."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chronomart.discovery import get_equivalent_sql
from chronomart.operators import cumulative
from chronomart.plans.players import loads, model
from chronomart.plans.players.reports import players_replay_backfill_diff
from tests.building import list_data_files
from tests.comparison import assert_same_table, run_sql

PLAYER_COUNT = 200
# Twenty tasks average ten players each; this limit allows for hash partitioning skew.
MAX_PLAYERS_PER_TASK = 25


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(cumulative, "SOURCE_ROWS_PER_TASK", 20, raising=False)


@pytest.fixture(scope="module")
def league_dir(sources) -> str:
    """Write two seasons per player with different heights. One player's first season is late-arriving."""
    rows = [
        {
            "player_name": f"p{i}",
            "season": season,
            "height": height,
            "loaded_at": datetime(2022, 1, 1),
        }
        for i in range(PLAYER_COUNT)
        for season, height in ((2020, "6-1"), (2021, "6-2"))
    ]
    rows[0]["loaded_at"] = datetime(2024, 1, 1)
    return sources(player_seasons=rows)


def max_players_per_task(df) -> int:
    counts_df = (
        df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count_distinct("player_name"))
    )
    return max(count for _, count in counts_df.collect())


@pytest.mark.parametrize("shuffle_partitions", [2, 20, 50])
def test_replay_backfill_diff_limits_players_per_task(
    spark, league_dir, shuffle_partitions
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
    diff_df = players_replay_backfill_diff(session, league_dir)
    assert max_players_per_task(diff_df) <= MAX_PLAYERS_PER_TASK
    assert_same_table(
        diff_df.toArrow(),
        run_sql(get_equivalent_sql(players_replay_backfill_diff), league_dir),
    )


def max_rows_per_file(warehouse_dir: str) -> int:
    return max(
        pq.read_metadata(file).num_rows for file in list_data_files(warehouse_dir)
    )


def test_restatement_limits_players_per_file(
    shuffling_spark, league_dir, warehouse_dir
):
    report_df = loads.players_late_rows_restatement(
        shuffling_spark, league_dir, warehouse_dir
    )
    assert max_rows_per_file(warehouse_dir) <= MAX_PLAYERS_PER_TASK
    assert_same_table(
        report_df.toArrow(),
        run_sql(get_equivalent_sql(loads.players_late_rows_restatement), league_dir),
    )


def test_backfill_limits_players_per_validation_task_and_file(
    spark, league_dir, warehouse_dir, monkeypatch
):
    validated_dfs = []
    monkeypatch.setattr(model, "check_entries", validated_dfs.append)
    players_df = loads.players_cumulative_backfill(spark, league_dir, warehouse_dir)
    assert max_players_per_task(*validated_dfs) <= MAX_PLAYERS_PER_TASK
    assert max_rows_per_file(warehouse_dir) <= MAX_PLAYERS_PER_TASK
    assert_same_table(
        players_df.toArrow(),
        run_sql(get_equivalent_sql(loads.players_cumulative_backfill), league_dir),
    )
