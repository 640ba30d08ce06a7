"""Graph analytics on the network of teammates and opponents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.operators.components import connected_components, build_star_edges
from chronomart.operators.neighbors import neighbor_counts
from chronomart.operators.pagerank import pagerank
from chronomart.operators.pairs import estimate_group_sizes
from chronomart.operators.skew import HotKeys
from chronomart.operators.top_neighbors import top_neighbors
from chronomart.plans.graph.box_scores import LINE_KEY, get_latest_lines, pair_edge_type
from chronomart.scratch import materialize
from chronomart.sources.inputs import read_source


def graph_player_degrees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each player's games, teams, distinct teammates and distinct opponents."""
    details = read_source(spark, source_dir, "game_details")
    box_scores = materialize(
        get_latest_lines(details, "team_id", "team_abbreviation"), "lines"
    )
    player_counts = box_scores.groupBy("player_id").agg(
        F.count("*").alias("game_count"),
        F.count_distinct("team_id").alias("team_count"),
    )
    degrees = neighbor_counts(box_scores, "player_id", "game_id", "team_abbreviation")
    return player_counts.join(degrees, "player_id").withColumnsRenamed(
        {"same_side_count": "teammate_count", "other_side_count": "opponent_count"}
    )


def graph_top_neighbors(
    spark: SparkSession, source_dir: str, count: int = 3
) -> DataFrame:
    """Rank each player's most frequent teammates and opponents, including both players' points."""
    details = read_source(spark, source_dir, "game_details")
    column_mapping = {
        "game_id": "group",
        "player_id": "member",
        "team_abbreviation": "side",
        "pts": "score",
    }
    box_scores = get_latest_lines(
        details, "team_abbreviation", "pts"
    ).withColumnsRenamed(column_mapping)
    group_sizes = estimate_group_sizes(
        details.withColumnsRenamed(column_mapping), ["group"], ["member"]
    )
    return top_neighbors(box_scores, group_sizes, count).select(
        F.col("member").alias("player_id"),
        pair_edge_type(F.col("same_side")),
        "position",
        F.col("neighbor").alias("neighbor_id"),
        F.col("meetings").alias("num_games"),
        F.col("score").alias("player_points"),
        F.col("neighbor_score").alias("neighbor_points"),
    )


def graph_teammate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the connected components of the teammate graph."""
    details = read_source(spark, source_dir, "game_details")
    lineup_key = ["game_id", "team_abbreviation"]
    lineups = get_latest_lines(details, "team_abbreviation").filter(
        F.col("team_abbreviation").isNotNull()
    )
    edges = build_star_edges(
        lineups, "player_id", lineup_key, HotKeys(details, lineup_key)
    )
    players = details.select("player_id").distinct()
    return connected_components(
        players, "player_id", edges, F.count("*").alias("component_size")
    )


def graph_player_pagerank(
    spark: SparkSession, source_dir: str, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for players, linking those who shared a game as teammates or opponents."""
    appearances = (
        read_source(spark, source_dir, "game_details").select(*LINE_KEY).distinct()
    )
    return pagerank(appearances, "player_id", "game_id", iterations, damping)
