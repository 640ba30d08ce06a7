"""Jobs that write the graph. Each vertex or edge load overwrites only the partitions for its own types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronomart.concurrency import run_concurrently
from chronomart.operators.graph import EdgeSpec, VertexSpec, count_graph_elements
from chronomart.plans.graph import model
from chronomart.plans.graph.box_scores import PAIRING_COLUMNS, get_latest_lines
from chronomart.plans.graph.model import (
    EDGES,
    GAME,
    PLAYER_PAIR,
    PLAYER,
    PLAYS_IN,
    PLAYS_ON,
    TEAM,
    VERTICES,
)
from chronomart.scratch import materialize
from chronomart.sources.inputs import read_source
from chronomart.sources.warehouse import Warehouse


class StoredGraph:
    """The vertex and edge tables in a warehouse."""

    def __init__(self, spark: SparkSession, warehouse_dir: str | None):
        warehouse = Warehouse(spark, warehouse_dir)
        self.vertices = warehouse.table(VERTICES)
        self.edges = warehouse.table(EDGES)

    def put_vertices(self, spec: VertexSpec, vertices: DataFrame) -> DataFrame:
        """Overwrite the vertex partition for ``spec`` and return the stored rows with decoded properties."""
        self.vertices.replace_partitions([spec.type], vertices)
        return spec.read(self.vertices.read_partitions([spec.type]))

    def put_edges(self, spec: EdgeSpec, edges: DataFrame) -> DataFrame:
        """Overwrite the edge partitions for ``spec`` and return the stored rows with decoded properties."""
        self.edges.replace_partitions(spec.edge_types, edges)
        return spec.read(self.edges.read_partitions(spec.edge_types))


def graph_build(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the graph from games, box scores and teams, and count the stored vertices and edges by type."""
    graph = StoredGraph(spark, warehouse_dir)
    games, details, teams = model.sources(spark, source_dir)

    def write_edges() -> None:
        lines = materialize(
            get_latest_lines(details, *PAIRING_COLUMNS, "start_position", "team_id"),
            "lines",
        )
        run_concurrently(
            spark,
            lambda: graph.put_edges(
                PLAYER_PAIR, model.build_pair_edges(details, lines)
            ),
            lambda: graph.put_edges(
                PLAYS_IN, model.build_plays_in_edges(details, lines)
            ),
        )

    run_concurrently(
        spark,
        write_edges,
        lambda: graph.put_vertices(PLAYER, model.build_player_vertices(details)),
        lambda: graph.put_vertices(GAME, model.build_game_vertices(games)),
        lambda: graph.put_vertices(TEAM, model.build_team_vertices(teams)),
    )
    return count_graph_elements(graph.vertices.read(), graph.edges.read())


def graph_game_vertices(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load a vertex per game, with its score and winner."""
    games = read_source(spark, source_dir, "games")
    return StoredGraph(spark, warehouse_dir).put_vertices(
        GAME, model.build_game_vertices(games)
    )


def graph_player_vertices(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load a vertex per player, with totals and teams aggregated over all raw box-score rows."""
    details = read_source(spark, source_dir, "game_details")
    return StoredGraph(spark, warehouse_dir).put_vertices(
        PLAYER, model.build_player_vertices(details)
    )


def graph_team_vertices(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load a vertex per team, with its abbreviation, nickname, city, arena and founding year."""
    teams = read_source(spark, source_dir, "teams")
    return StoredGraph(spark, warehouse_dir).put_vertices(
        TEAM, model.build_team_vertices(teams)
    )


def graph_plays_in_edges(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load an edge from each player to each of their games, with the box-score line as properties."""
    details = read_source(spark, source_dir, "game_details")
    return StoredGraph(spark, warehouse_dir).put_edges(
        PLAYS_IN, model.build_plays_in_edges(details)
    )


def graph_plays_on_edges(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load an edge from each player to each of their teams, with game count and total points."""
    details = read_source(spark, source_dir, "game_details")
    return StoredGraph(spark, warehouse_dir).put_edges(
        PLAYS_ON, model.build_plays_on_edges(details)
    )


def graph_player_pair_edges(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the teammate and opponent edges between players, with game count and total points per pair."""
    details = read_source(spark, source_dir, "game_details")
    return StoredGraph(spark, warehouse_dir).put_edges(
        PLAYER_PAIR, model.build_pair_edges(details)
    )
