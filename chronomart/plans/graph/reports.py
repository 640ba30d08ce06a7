"""One- and two-hop queries over the graph's vertices, edges and JSON properties.

If ``warehouse_dir`` is given, a report reads the graph stored there. Otherwise it builds the
vertices and edges it needs from the source data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.json_text import json_field
from chronomart.functions.numbers import safe_divide
from chronomart.operators.graph import (
    OBJECT_KEY,
    SUBJECT_KEY,
    as_objects,
    as_subjects,
    find_dangling_edges,
    summarize_outgoing,
    count_vertices,
)
from chronomart.operators.merge import union_all
from chronomart.operators.skew import HotKeys, lookup_join
from chronomart.plans.graph import model
from chronomart.plans.graph.loads import StoredGraph
from chronomart.plans.graph.model import GAME, PLAYER_PAIR, PLAYER, PLAYS_IN, TEAM
from chronomart.sources.inputs import read_source


def graph_vertex_counts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the graph's game, player and team vertices."""
    if warehouse_dir:
        vertices, _ = _stored(spark, warehouse_dir)
    else:
        games, details, teams = model.sources(spark, source_dir)
        vertices = union_all(
            [
                model.build_game_vertices(games),
                model.build_player_vertices(details),
                model.build_team_vertices(teams),
            ]
        )
    return count_vertices(vertices)


def graph_player_max_points(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the maximum single-game points per player name, in descending order."""
    if warehouse_dir:
        vertices, edges = _stored(spark, warehouse_dir)
    else:
        details = read_source(spark, source_dir, "game_details")
        vertices = model.build_player_vertices(details)
        edges = model.build_plays_in_edges(details)
    return (
        summarize_outgoing(vertices, PLAYS_IN.read(edges), F.max("pts").alias("pts"))
        .groupBy(json_field("properties", "player_name").alias("player_name"))
        .agg(F.max("pts").try_cast("int").alias("player_points"))
        .filter(F.col("player_points").isNotNull())
        .orderBy(F.desc("player_points"), "player_name")
    )


def graph_neighbor_profile(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Enrich each player-to-player edge with its subject's career games-per-point ratio."""
    if warehouse_dir:
        (vertices, edges), hot_keys = _stored(spark, warehouse_dir), None
    else:
        details = read_source(spark, source_dir, "game_details")
        vertices = model.build_player_vertices(details)
        edges = model.build_pair_edges(details)
        hot_keys = HotKeys(
            _vertex_keys(details, "player_id", "player"), ["identifier", "type"]
        )
    subjects = as_subjects(PLAYER.read(vertices)).select(
        *SUBJECT_KEY,
        "player_name",
        safe_divide(F.col("number_of_games"), F.col("total_points")).alias(
            "games_per_point"
        ),
    )
    return lookup_join(
        PLAYER_PAIR.read(edges),
        subjects,
        SUBJECT_KEY,
        OBJECT_KEY,
        "inner",
        hot=hot_keys,
    ).select(
        "subject_identifier",
        "object_identifier",
        "edge_type",
        "player_name",
        "games_per_point",
        "subject_points",
        "num_games",
    )


def graph_dangling_edges(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find edges that reference a missing game or team vertex."""
    if warehouse_dir:
        (vertices, edges), hot_keys = _stored(spark, warehouse_dir), None
    else:
        games, details, teams = model.sources(spark, source_dir)
        vertices = model.build_game_vertices(games).unionByName(
            model.build_team_vertices(teams)
        )
        edges = model.build_plays_in_edges(details).unionByName(
            model.build_plays_on_edges(details)
        )
        target_keys = _vertex_keys(details, "game_id", "game").unionByName(
            _vertex_keys(details, "team_id", "team")
        )
        hot_keys = HotKeys(target_keys, ["identifier", "type"])
    return find_dangling_edges(vertices, edges, hot_keys).select(
        "subject_identifier", "object_identifier", "object_type", "edge_type"
    )


def graph_player_team_records(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate wins and scoring per player and team by traversing from players through games to teams."""
    if warehouse_dir:
        (vertices, edges), hot_games, hot_teams = (
            _stored(spark, warehouse_dir),
            None,
            None,
        )
    else:
        games, details, teams = model.sources(spark, source_dir)
        vertices = union_all(
            [
                model.build_game_vertices(games),
                model.build_player_vertices(details),
                model.build_team_vertices(teams),
            ]
        )
        edges = model.build_plays_in_edges(details)
        hot_games = HotKeys(
            _vertex_keys(details, "game_id", "game"), ["identifier", "type"]
        )
        hot_teams = HotKeys(
            _vertex_keys(details, "team_id", "team"), ["identifier", "type"]
        )
    game_results = as_objects(GAME.read(vertices)).select(
        *OBJECT_KEY, "winning_team", F.lit(True).alias("is_known")
    )
    appearances = lookup_join(
        PLAYS_IN.read(edges), game_results, OBJECT_KEY, SUBJECT_KEY, hot=hot_games
    )
    is_win = F.col("team_id").eqNullSafe(F.col("winning_team"))
    records = (
        appearances.groupBy(*SUBJECT_KEY, "team_id").agg(
            F.count("team_id").alias("game_count"),
            F.count("is_known").alias("known_games"),
            F.count_if(is_win).alias("wins"),
            F.try_divide(F.count_if(is_win), F.count("is_known")).alias("win_rate"),
            F.avg(F.when(is_win, F.col("pts"))).alias("mean_points_won"),
            F.avg(F.when(F.col("is_known") & ~is_win, F.col("pts"))).alias(
                "mean_points_other"
            ),
        )
        # Drop rows without a team after aggregating; an earlier filter would parse the JSON properties twice.
        .filter(F.col("game_count") > 0)
    )
    team_edges = records.withColumns(
        dict(zip(OBJECT_KEY, (F.col("team_id").cast("string"), F.lit(TEAM.type))))
    )
    nicknames = as_objects(TEAM.read(vertices)).select(*OBJECT_KEY, "nickname")
    return (
        lookup_join(team_edges, nicknames, OBJECT_KEY, SUBJECT_KEY, hot=hot_teams)
        .join(
            as_subjects(PLAYER.read(vertices)).select(*SUBJECT_KEY, "player_name"),
            list(SUBJECT_KEY),
            "left",
        )
        .select(
            F.col("subject_identifier").cast("bigint").alias("player_id"),
            *("team_id", "player_name", "nickname"),
            *records.drop(*SUBJECT_KEY, "team_id").columns,
        )
    )


def _stored(spark: SparkSession, warehouse_dir: str) -> tuple[DataFrame, DataFrame]:
    graph = StoredGraph(spark, warehouse_dir)
    return graph.vertices.read(), graph.edges.read()


def _vertex_keys(details: DataFrame, id_col: str, vertex_type: str) -> DataFrame:
    """Return the vertex key of each source row, to detect hot keys cheaply before building any edges."""
    return details.select(
        F.col(id_col).cast("string").alias("identifier"),
        F.lit(vertex_type).alias("type"),
    )
