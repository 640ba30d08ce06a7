"""Graph table schemas, and builders that derive each vertex and edge type from the relational sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.arrays import sorted_distinct_with_null
from chronomart.operators.graph import EDGE_KEY, VERTEX_KEY, EdgeSpec, VertexSpec
from chronomart.plans.graph.box_scores import (
    PAIRING_COLUMNS,
    get_latest_lines,
    meetings,
    pair_totals,
)
from chronomart.sources.inputs import read_source
from chronomart.sources.tables import TableSpec

# Allowed values for the vertex type and edge type enums.
VERTEX_TYPES = ("player", "team", "game")
EDGE_TYPES = ("plays_against", "shares_team", "plays_in", "plays_on")

VERTICES = TableSpec(
    "vertices",
    "identifier string, type string, properties string",
    partition_by="type",
    key=VERTEX_KEY,
    labels={"type": VERTEX_TYPES},
)
EDGES = TableSpec(
    "edges",
    """subject_identifier string, subject_type string, object_identifier string,
    object_type string, edge_type string, properties string""",
    partition_by="edge_type",
    key=EDGE_KEY,
    labels={
        "subject_type": VERTEX_TYPES,
        "object_type": VERTEX_TYPES,
        "edge_type": EDGE_TYPES,
    },
)

GAME = VertexSpec("game", "pts_home int, pts_away int, winning_team bigint")
PLAYER = VertexSpec(
    "player",
    "player_name string, number_of_games bigint, total_points double, teams array<bigint>",
)
TEAM = VertexSpec(
    "team",
    "abbreviation string, nickname string, city string, arena string, year_founded int",
)

PLAYS_IN = EdgeSpec(
    "player",
    "game",
    ("plays_in",),
    "start_position string, pts float, team_id bigint, team_abbreviation string",
)
PLAYS_ON = EdgeSpec(
    "player", "team", ("plays_on",), "num_games bigint, total_points double"
)
PLAYER_PAIR = EdgeSpec(
    "player",
    "player",
    ("plays_against", "shares_team"),
    "num_games bigint, subject_points double, object_points double",
)


def sources(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    """Read the ``games``, ``game_details`` and ``teams`` sources, in that order."""
    return [
        read_source(spark, source_dir, name)
        for name in ("games", "game_details", "teams")
    ]


def build_game_vertices(games: DataFrame) -> DataFrame:
    """Build one vertex per game. The winner defaults to the visiting team unless ``home_team_wins`` is 1."""
    winner = F.when(F.col("home_team_wins") == 1, F.col("home_team_id")).otherwise(
        F.col("visitor_team_id")
    )
    return GAME.build(games.withColumn("winning_team", winner), "game_id")


def build_player_vertices(details: DataFrame) -> DataFrame:
    """Build one vertex per player from all rows of ``details``. Deduplicate first to avoid double counting."""
    career_stats = details.groupBy("player_id").agg(
        F.max("player_name").alias("player_name"),
        F.count("*").alias("number_of_games"),
        F.sum("pts").alias("total_points"),
        sorted_distinct_with_null(F.col("team_id")).alias("teams"),
    )
    return PLAYER.build(career_stats, "player_id")


def build_team_vertices(teams: DataFrame) -> DataFrame:
    """Build one vertex per team, dropping duplicate source rows."""
    return TEAM.build(
        teams.distinct().withColumnRenamed("yearfounded", "year_founded"), "team_id"
    )


def build_plays_in_edges(
    details: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    """Build one edge from each player to each of their games. Pass ``lines`` to reuse deduplicated lines."""
    lines = lines or get_latest_lines(
        details, "start_position", "pts", "team_id", "team_abbreviation"
    )
    return PLAYS_IN.build(lines, "player_id", "game_id")


def build_plays_on_edges(details: DataFrame) -> DataFrame:
    """Build one edge from each player to each of their teams."""
    player_team_totals = (
        get_latest_lines(details, "team_id", "pts")
        .filter(F.col("team_id").isNotNull())
        .groupBy("player_id", "team_id")
        .agg(F.count("*").alias("num_games"), F.sum("pts").alias("total_points"))
    )
    return PLAYS_ON.build(player_team_totals, "player_id", "team_id")


def build_pair_edges(details: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Build teammate and opponent edges between players who shared a game, in one direction only."""
    totals = pair_totals(
        meetings(lines or get_latest_lines(details, *PAIRING_COLUMNS), lines or details)
    )
    return PLAYER_PAIR.build(totals, "subject_id", "object_id")
