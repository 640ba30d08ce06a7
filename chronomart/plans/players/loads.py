"""Jobs that write the cumulative players table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.times import timestamp_ntz_literal
from chronomart.operators.calendar import count_rows_per_period
from chronomart.operators.cumulative import repartition_by_source_size, unnest_history
from chronomart.operators.skew import FILE_POSITION, is_broadcastable, lookup_join
from chronomart.plans.players import model
from chronomart.plans.players.model import (
    BACKFILLED_PLAYERS,
    FIRST_SEASON,
    LAST_SEASON,
    PLAYERS,
)
from chronomart.plans.replay import replay_in_runs
from chronomart.scratch import materialize
from chronomart.sources.inputs import read_source
from chronomart.sources.snapshot_tables import SnapshotTable
from chronomart.sources.warehouse import Warehouse


def players_cumulative_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    season: int = 2001,
    buckets: int | None = None,
) -> DataFrame:
    """Incrementally load one season into the players table and return the stored snapshot.

    Reads only the previous snapshot and the source rows for ``season``. A new table is seeded with the
    previous snapshot from the source; an existing table must already contain it. If ``buckets`` is set,
    a new table is bucketed by player, so the load does not shuffle the stored histories.
    """
    seasons = read_source(spark, source_dir, "player_seasons")
    players = Warehouse(spark, warehouse_dir).snapshots(PLAYERS, buckets)
    if players.is_new():
        players.store(
            season - 1, players.align(model.build_snapshot(seasons, season - 1))
        )
    entries = model.season_entries(seasons.filter(F.col("season") == season))
    players.store(
        season,
        model.next_snapshot(players.snapshot(season - 1), players.align(entries)),
    )
    return players.snapshot(season).drop("is_active")


def players_cumulative_backfill(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
    buckets: int | None = None,
) -> DataFrame:
    """Drop the backfilled players table and rebuild all its snapshots in one batch, not incrementally.

    Its histories start at ``first_season`` and its attributes are static, so it is stored separately
    from the table that the incremental loads write and the reports read.
    """
    seasons = read_source(spark, source_dir, "player_seasons")
    players = Warehouse(spark, warehouse_dir).snapshots(
        BACKFILLED_PLAYERS.unchecked(), buckets
    )
    model.check_entries(
        repartition_by_source_size(
            model.season_entries(seasons), PLAYERS.entity, seasons.count()
        )
    )
    players.rebuild(model.build_backfill_snapshots(seasons, first_season, last_season))
    return players.read()


def players_cumulative_replay(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    last_season: int = LAST_SEASON,
    seasons_per_run: int = 15,
    buckets: int | None = None,
) -> DataFrame:
    """Load each season in order, starting from the earliest in the source, and return the full players table.

    Seasons are processed in batches of ``seasons_per_run``. Each batch depends only on what the
    previous one persisted, so the job resumes the same way after a failure. Late-arriving rows
    trigger a reload from their season onward.
    """
    seasons = read_source(spark, source_dir, "player_seasons")
    players = Warehouse(spark, warehouse_dir).snapshots(PLAYERS.unchecked(), buckets)
    # Partition by season once up front, so each step reads only its own season's rows.
    entries = materialize(
        model.season_entries(seasons), "season-entries", "current_season"
    )
    model.check_entries(entries)

    def build_next_snapshot(previous_season: int | None, season: int) -> DataFrame:
        new_entries = players.align(entries.filter(F.col("current_season") == season))
        return model.next_snapshot(players.snapshot(previous_season), new_entries)

    row_counts = count_rows_per_period(seasons, "season")
    first_season = min([*row_counts, *players.partitions()], default=last_season + 1)
    replay_in_runs(
        {players: build_next_snapshot},
        range(first_season, last_season + 1),
        row_counts,
        seasons_per_run,
    )
    return players.read().drop("is_active")


def players_late_rows_restatement(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    last_season: int = 2021,
    late_from: date = date(2023, 1, 1),
) -> DataFrame:
    """Restate the players table to include late-arriving source rows loaded on or after ``late_from``.

    Returns the old and new season count and scoring class of each restated row. A new table is
    first built through ``last_season`` from the on-time rows. An existing table is restated
    through its latest snapshot.
    """
    seasons = read_source(spark, source_dir, "player_seasons")
    is_late = F.col("loaded_at") >= timestamp_ntz_literal(late_from)
    players = Warehouse(spark, warehouse_dir).snapshots(PLAYERS)
    if players.is_new():
        players.rebuild(
            model.build_cumulative_snapshots(seasons.filter(~is_late), last_season)
        )
    else:
        last_season = players.latest_period()
    return restate(players, seasons, seasons.filter(is_late), last_season)


def restate(
    players: SnapshotTable, seasons: DataFrame, late_rows: DataFrame, last_season: int
) -> DataFrame:
    """Recompute each player whose history is missing any ``late_rows``, from their earliest missing season on.

    Other players are copied unchanged, and snapshots before the earliest late season are not read.
    """
    loaded_seasons = unnest_history(
        players.read_partitions([last_season]), ["player_name"], "season_stats"
    )
    missing_seasons = (
        late_rows.select("player_name", "season")
        .distinct()
        .join(loaded_seasons, ["player_name", "season"], "left_anti")
    )
    affected = materialize(
        missing_seasons.groupBy(F.col("player_name").alias("late_player")).agg(
            F.min("season").alias("late_season")
        ),
        "late-players",
    )
    (earliest_season,) = affected.agg(
        F.coalesce(F.min("late_season"), F.lit(last_season + 1))
    ).first()
    season_range = range(earliest_season, last_season + 1)
    is_restated = (F.col("player_name") == F.col("late_player")) & (
        F.col("current_season") >= F.col("late_season")
    )
    affected_names = affected.select(F.col("late_player").alias("player_name"))
    careers = lookup_join(
        seasons, affected_names, ["player_name"], FILE_POSITION, "left_semi"
    )
    recomputed = model.build_cumulative_snapshots(careers, last_season)
    restated = materialize(
        recomputed.join(affected, is_restated, "left_semi"), "restated-players"
    )
    existing = players.read_partitions(season_range)
    key_cols = list(PLAYERS.key)

    def summarize(df: DataFrame, prefix: str) -> DataFrame:
        seasons_played = F.size("season_stats").alias(f"{prefix}_seasons")
        return df.select(
            *key_cols, seasons_played, F.col("scoring_class").alias(f"{prefix}_class")
        )

    # Avoid a semi join: Spark would push it below the projection and shuffle the full history arrays.
    old_summary = (
        summarize(existing, "old").join(affected, is_restated).drop(*affected.columns)
    )
    comparison = (
        summarize(restated, "new")
        .join(old_summary, key_cols, "left")
        .fillna(0, "old_seasons")
    )
    # Materialize the report first, because the restatement overwrites the rows it compares against.
    report = materialize(comparison, "restatement-report")
    if not is_broadcastable(affected):
        # Without a broadcast, the join shuffles full histories, and each task sorts them for both the join and the write.
        existing = repartition_by_source_size(
            existing, PLAYERS.entity, existing.count()
        )
    # Avoid an anti join: Spark would push it below the repartition.
    unchanged = (
        existing.join(affected, is_restated, "left")
        .filter(F.col("late_player").isNull())
        .drop(*affected.columns)
    )
    players.replace_partitions(season_range, unchanged.unionByName(restated))
    return report.select(
        *key_cols, "old_seasons", "new_seasons", "old_class", "new_class"
    )
