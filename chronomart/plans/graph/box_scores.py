"""Deduplicate and pair box-score lines, whose source contains duplicates, reloads and corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.operators.dedup import last_per_key
from chronomart.operators.pairs import estimate_group_sizes, generate_member_pairs
from chronomart.sources.entity_tables import EntityTable
from chronomart.sources.inputs import read_source

LINE_KEY = ("game_id", "player_id")

# Columns required to generate player pairs within a game.
PAIRING_COLUMNS = ("player_name", "team_abbreviation", "pts")


def game_details_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate to the latest line per game and player, and count the source rows for each key."""
    details = read_source(spark, source_dir, "game_details")
    return last_per_key(details, LINE_KEY, ["loaded_at"], count_as="source_rows")


def get_latest_lines(details: DataFrame, *columns: str) -> DataFrame:
    """Return the key and ``columns`` of the most recently loaded line per game and player."""
    projected = details.select(*LINE_KEY, "loaded_at", *columns)
    return last_per_key(projected, LINE_KEY, ["loaded_at"]).drop("loaded_at")


def get_new_or_updated_lines(
    details: DataFrame, target_table: EntityTable
) -> DataFrame:
    """Return the latest line per game and player, unless ``target_table`` has the same or a newer version."""
    existing = target_table.rows_for(details.select("game_id")).select(
        *LINE_KEY, F.col("loaded_at").alias("_known")
    )
    joined = last_per_key(details, LINE_KEY, ["loaded_at"]).join(
        existing, list(LINE_KEY), "left"
    )
    return joined.filter(
        F.col("_known").isNull() | (F.col("loaded_at") > F.col("_known"))
    ).drop("_known")


def pair_edge_type(same_team: Column) -> Column:
    """Return the ``edge_type`` column for two players in the same game."""
    return (
        F.when(same_team, "shares_team").otherwise("plays_against").alias("edge_type")
    )


def meetings(
    lines: DataFrame, details: DataFrame, game: Sequence[str] = ("game_id",)
) -> DataFrame:
    """Return one row per player pair per game, with the ``edge_type`` and each player's points.

    Group sizes are estimated from ``details``, stored rows that include ``lines``. Players with a null
    team count as opponents. Player ID breaks ties, so players with identical or null names are also paired.
    """
    same_team = F.col("subject.team_abbreviation") == F.col("object.team_abbreviation")
    group_sizes = estimate_group_sizes(details, ["game_id"], ["player_id"])
    return generate_member_pairs(
        lines, game, ["player_name", "player_id"], group_sizes
    ).select(
        *game,
        F.col("subject.player_id").alias("subject_id"),
        F.col("object.player_id").alias("object_id"),
        pair_edge_type(same_team),
        F.col("subject.pts").alias("subject_pts"),
        F.col("object.pts").alias("object_pts"),
    )


def pair_totals(player_pairs: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`meetings` to one row per player pair and edge type."""
    return player_pairs.groupBy("subject_id", "object_id", "edge_type").agg(
        F.count("*").alias("num_games"),
        F.sum("subject_pts").alias("subject_points"),
        F.sum("object_pts").alias("object_points"),
    )
