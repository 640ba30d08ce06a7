"""Reports on the cumulative players table.

Single-snapshot reports read the snapshot from ``warehouse_dir``, which avoids a shuffle. If no
warehouse is given, they compute the snapshot from the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronomart.functions.arrays import array_sum, consecutive_run_lengths
from chronomart.functions.numbers import sum_or_zero
from chronomart.operators import cumulative
from chronomart.operators.dedup import distinct_by_entity
from chronomart.operators.quality import diff_tables
from chronomart.operators.skew import HotKeys, lookup_join
from chronomart.plans.graph.box_scores import get_latest_lines
from chronomart.plans.players import model
from chronomart.plans.players.model import FIRST_SEASON, LAST_SEASON, PLAYER_ATTRIBUTES
from chronomart.sources.inputs import read_source
from chronomart.sources.warehouse import Warehouse


def players_history_unnest(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    season: int = 2001,
) -> DataFrame:
    """Flatten one snapshot into a row per player and season played."""
    snapshot = _snapshot(spark, source_dir, warehouse_dir, season)
    return cumulative.unnest_history(snapshot, ["player_name"], "season_stats")


def players_top_improvers(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    season: int = 2001,
    count: int = 10,
    skip_unknown: bool = False,
) -> DataFrame:
    """Rank the players whose points per game grew most from their first season to their latest.

    Players without points in either of those seasons sort first, unless ``skip_unknown`` is set.
    """
    snapshot = _snapshot(spark, source_dir, warehouse_dir, season)
    improvers = cumulative.top_improvers(
        snapshot, ["player_name"], "season_stats", "pts", count, skip_unknown
    )
    return improvers.withColumnsRenamed(
        {
            "first_value": "first_season_point",
            "last_value": "last_season_point",
            "ratio": "improvement_percent",
        }
    )


def player_career_summary(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    season: int = LAST_SEASON,
) -> DataFrame:
    """Summarize each player's career from one snapshot row: totals, best season, longest streak and comebacks."""
    stats = F.col("season_stats")
    scored_seasons = F.filter(stats, lambda entry: entry["pts"].isNotNull())
    season_points = F.transform(
        scored_seasons, lambda entry: entry["pts"].cast("double") * entry["gp"]
    )
    best_season_index = F.array_position(stats["pts"], F.array_max(stats["pts"])).cast(
        "int"
    )
    return (
        _snapshot(spark, source_dir, warehouse_dir, season)
        .withColumn("runs", consecutive_run_lengths(stats["season"]))
        .select(
            "player_name",
            F.size(stats).alias("seasons_played"),
            array_sum(stats["gp"], "bigint").alias("total_games"),
            F.try_divide(
                array_sum(season_points, "double"),
                array_sum(scored_seasons["gp"], "bigint"),
            ).alias("career_pts"),
            F.element_at(stats["season"], best_season_index).alias("best_season"),
            F.array_max("runs").alias("longest_run"),
            (F.size("runs") - 1).alias("comebacks"),
        )
    )


def player_season_spine(
    spark: SparkSession,
    source_dir: str,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Build a spine with one row per player and season since their debut, including seasons not played."""
    seasons = read_source(spark, source_dir, "player_seasons")
    spine = cumulative.build_period_spine(
        seasons, ["player_name"], "season", first_season, last_season
    )
    return spine.withColumnsRenamed(
        {"first_period": "first_season", "is_present": "played"}
    )


def player_class_transitions(
    spark: SparkSession, source_dir: str, last_season: int = LAST_SEASON
) -> DataFrame:
    """Count transitions between scoring classes per season, including to and from the inactive state."""
    seasons = read_source(spark, source_dir, "player_seasons")
    snapshots = model.build_cumulative_snapshots(seasons, last_season, attributes=False)
    state = F.when(F.col("is_active"), F.col("scoring_class")).otherwise("inactive")
    transitions = cumulative.count_state_transitions(
        snapshots, ["player_name"], "current_season", state
    )
    return transitions.withColumnsRenamed(
        {"current_season": "season", "entity_count": "player_count"}
    )


def players_replay_backfill_diff(
    spark: SparkSession,
    source_dir: str,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Return the rows whose attributes differ between season-by-season incremental loads and a backfill."""
    seasons = read_source(spark, source_dir, "player_seasons")
    diff_columns = ["player_name", "current_season", *PLAYER_ATTRIBUTES]
    replayed = model.build_cumulative_snapshots(seasons, last_season).filter(
        F.col("current_season") >= first_season
    )
    backfilled = model.build_backfill_snapshots(seasons, first_season, last_season)
    differences = diff_tables(
        replayed.select(diff_columns),
        backfilled.select(diff_columns),
        ("replay", "backfill"),
    )
    return differences.drop("surplus_rows")


def points_by_scoring_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate box-score points by season and each player's scoring class as of the start of that season."""
    details = read_source(spark, source_dir, "game_details")
    games = read_source(spark, source_dir, "games").select("game_id", "season").dropna()
    lines = get_latest_lines(details, "player_name", "pts")
    player_totals = (
        lookup_join(
            lines,
            games,
            ["game_id"],
            ["player_id"],
            "inner",
            hot=HotKeys(details, ["game_id"]),
        )
        .groupBy("season", "player_id", "player_name")
        .agg(
            F.count("*").alias("lines"),
            F.count("pts").alias("scored"),
            F.sum("pts").alias("points"),
        )
    )
    season = F.col("season")
    replaced_in = F.col("replaced_in")
    totals_with_class = lookup_join(
        player_totals,
        _scoring_class_intervals(read_source(spark, source_dir, "player_seasons")),
        ["player_name"],
        spread_by=["player_id"],
        condition=(F.col("earned_in") < season)
        & (replaced_in.isNull() | (season <= replaced_in)),
        hot=HotKeys(details, ["player_name"]),
    )
    return (
        totals_with_class.fillna("unrated", "scoring_class")
        .groupBy("season", "scoring_class")
        .agg(
            sum_or_zero("lines").alias("line_count"),
            F.count_distinct("player_id").alias("player_count"),
            F.sum("points").alias("total_points"),
            F.try_divide(F.sum("points"), F.sum("scored")).alias("mean_points"),
        )
    )


def _scoring_class_intervals(seasons: DataFrame) -> DataFrame:
    """Return each player's scoring class per season, along with the season that supersedes it."""
    player_window = Window.partitionBy("player_name").orderBy("season")
    return distinct_by_entity(
        seasons.select("player_name", "season", "pts"), ["player_name"]
    ).select(
        "player_name",
        model.scoring_class(F.col("pts")).alias("scoring_class"),
        F.col("season").alias("earned_in"),
        F.lead("season").over(player_window).alias("replaced_in"),
    )


def _snapshot(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, season: int
) -> DataFrame:
    if warehouse_dir:
        return Warehouse(spark, warehouse_dir).snapshots(model.PLAYERS).snapshot(season)
    return model.build_snapshot(
        read_source(spark, source_dir, "player_seasons"), season, attributes=False
    )
