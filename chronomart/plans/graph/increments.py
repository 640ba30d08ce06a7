"""Incrementally update player-to-player edges without recomputing the pairs for every game."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.comparison import all_of
from chronomart.functions.times import timestamp_ntz_literal
from chronomart.operators.dedup import last_per_key
from chronomart.plans.graph.box_scores import (
    LINE_KEY,
    PAIRING_COLUMNS,
    meetings,
    get_new_or_updated_lines,
)
from chronomart.plans.graph.loads import StoredGraph
from chronomart.plans.graph.model import PLAYER_PAIR
from chronomart.scratch import materialize
from chronomart.sources.entity_tables import EntityTable
from chronomart.sources.inputs import read_source
from chronomart.sources.tables import TableSpec
from chronomart.sources.warehouse import Warehouse

PAIR_KEY = ("subject_id", "object_id", "edge_type")

# All measures are additive across games, so a game's contribution can be retracted. The *_scored
# measures count games with non-null points, to distinguish a zero total from a null one.
MEASURES = (
    "num_games",
    "subject_points",
    "subject_scored",
    "object_points",
    "object_scored",
)

PAIR_TOTALS = TableSpec(
    "pair_totals",
    """subject_id bigint, object_id bigint, edge_type string, num_games bigint,
    subject_points double, subject_scored bigint, object_points double, object_scored bigint,
    merge_action string""",
    entity=PAIR_KEY,
    key=PAIR_KEY,
    labels={"edge_type": PLAYER_PAIR.edge_types},
)
COUNTED_LINES = TableSpec(
    "counted_lines",
    """game_id bigint, player_id bigint, loaded_at timestamp_ntz, player_name string,
    team_abbreviation string, pts float""",
    entity=LINE_KEY,
)


def graph_pair_edges_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    start_before: date = date(2022, 1, 1),
    publish: bool = False,
    loaded_from: date | None = None,
) -> DataFrame:
    """Merge new, late and corrected box-score lines into the stored player-to-player edges.

    Processed lines are also stored, so the source only needs to contain new data, and ``loaded_from``
    can filter it accordingly. A new table is initialized from the lines loaded before
    ``start_before``. ``merge_action`` records how the latest merge affected each edge. With ``publish``,
    the result also overwrites the player-to-player edges in the warehouse graph.
    """
    details = read_source(spark, source_dir, "game_details").select(
        *LINE_KEY, "loaded_at", *PAIRING_COLUMNS
    )
    if loaded_from:
        details = details.filter(
            F.col("loaded_at") >= timestamp_ntz_literal(loaded_from)
        )
    totals_table, lines_table = map(
        Warehouse(spark, warehouse_dir).entities, (PAIR_TOTALS, COUNTED_LINES)
    )
    if lines_table.latest_version() < 0:
        merge_lines(
            totals_table,
            lines_table,
            details.filter(F.col("loaded_at") < timestamp_ntz_literal(start_before)),
        )
    merge_lines(totals_table, lines_table, details)
    is_in_latest_merge = F.col("written_in") == max(totals_table.latest_version(), 1)
    edges = (
        totals_table.read("written_in")
        .filter(F.col("num_games") > 0)
        .select(
            F.col("subject_id").cast("string").alias("subject_identifier"),
            F.col("object_id").cast("string").alias("object_identifier"),
            "edge_type",
            *(measure.alias(name) for name, measure in _reported_measures().items()),
            F.when(is_in_latest_merge, F.col("merge_action"))
            .otherwise("kept")
            .alias("merge_action"),
        )
    )
    if publish:
        graph = StoredGraph(spark, warehouse_dir)
        graph.put_edges(
            PLAYER_PAIR,
            PLAYER_PAIR.build(edges, "subject_identifier", "object_identifier"),
        )
    return edges


def merge_lines(
    totals_table: EntityTable, lines_table: EntityTable, details: DataFrame
) -> None:
    """Recompute pairs for the games with new or updated lines in ``details``, and upsert only their edges.

    The lines are committed last, so a merge that fails earlier is retried with the same version number.
    """
    previous_version = lines_table.latest_version()
    new_lines = materialize(get_new_or_updated_lines(details, lines_table), "new-lines")
    if previous_version >= 0 and new_lines.isEmpty():
        return
    previous_lines = lines_table.rows_for(new_lines.select("game_id"))
    revised_lines = last_per_key(
        previous_lines.unionByName(new_lines), LINE_KEY, ["loaded_at"]
    )
    signed_lines = previous_lines.withColumn("sign", F.lit(-1)).unionByName(
        revised_lines.withColumn("sign", F.lit(1))
    )
    deltas = materialize(
        _compute_edge_deltas(materialize(signed_lines, "revised-games")), "edge-changes"
    )
    totals_table.merge(
        previous_version + 1, deltas, lambda existing: _apply_deltas(existing, deltas)
    )
    lines_table.put(previous_version + 1, new_lines)


def _compute_edge_deltas(lines: DataFrame) -> DataFrame:
    """Compute the net change in each edge's measures, subtracting games with a ``sign`` of -1."""
    sign = F.col("sign")
    measures = [F.sum(sign).alias("num_games")]
    for endpoint in ("subject", "object"):
        points = F.col(f"{endpoint}_pts")
        measures.append(
            F.sum(sign * F.coalesce(points, F.lit(0.0))).alias(f"{endpoint}_points")
        )
        measures.append(
            F.sum(sign * points.isNotNull().cast("int")).alias(f"{endpoint}_scored")
        )
    return (
        meetings(lines, lines, game=["game_id", "sign"])
        .groupBy(*PAIR_KEY)
        .agg(*measures)
    )


def _apply_deltas(existing: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add ``deltas`` to the existing totals. An edge with no remaining games is kept with ``num_games`` of 0."""
    old_totals = existing.filter(F.col("num_games") > 0).select(
        *PAIR_KEY, *(F.col(name).alias(f"old_{name}") for name in MEASURES)
    )
    updated_measures = {
        name: F.coalesce(F.col(f"old_{name}") + F.col(name), name) for name in MEASURES
    }
    is_unchanged = all_of(
        old.eqNullSafe(new)
        for old, new in zip(
            _reported_measures("old_").values(), _reported_measures().values()
        )
    )
    merge_action = (
        F.when(F.col("old_num_games").isNull(), "inserted")
        .when(is_unchanged, "kept")
        .otherwise("updated")
    )
    return (
        deltas.join(old_totals, list(PAIR_KEY), "left")
        .withColumns(updated_measures)
        .withColumn("merge_action", merge_action)
    )


def _reported_measures(prefix: str = "") -> dict[str, Column]:
    """Return an edge's three output measures. A points total is null if no game has non-null points."""
    measures = {"num_games": F.col(f"{prefix}num_games")}
    for endpoint in ("subject", "object"):
        measures[f"{endpoint}_points"] = F.when(
            F.col(f"{prefix}{endpoint}_scored") > 0, F.col(f"{prefix}{endpoint}_points")
        )
    return measures
