from __future__ import annotations

from datetime import date, datetime
from unittest.mock import patch

import pytest

from chronomart.plans.graph import box_scores, loads, reports
from chronomart.plans.graph.increments import graph_pair_edges_merge
from chronomart.plans.graph.model import PLAYER_PAIR, PLAYER
from tests.building import list_data_files, stored_tables
from tests.comparison import collect_sorted_rows


def line(game_id, player_id, team_abbreviation, pts, loaded=1):
    return {
        "game_id": game_id,
        "player_id": player_id,
        "player_name": " abc"[player_id],
        "team_id": "XY".index(team_abbreviation) + 1,
        "team_abbreviation": team_abbreviation,
        "pts": pts,
        "loaded_at": datetime(2020, 1, loaded),
    }


LINES = [
    line(1, 1, "X", 10),
    line(1, 1, "X", 10),
    line(1, 2, "X", 0),
    line(1, 3, "Y", None),
]
LINES += [line(2, 1, "X", 20), line(2, 2, "Y", 0)]


@pytest.fixture(scope="module")
def graph_dir(spark, sources, tmp_path_factory):
    """Build a graph on top of a partial build that stopped after the player vertices, and return its directory."""
    source_dir = sources(
        game_details=LINES, games=[{"game_id": 1}], teams=[{"team_id": 2}] * 2
    )
    output_dir = str(tmp_path_factory.mktemp("graph"))
    for load in (
        loads.graph_plays_on_edges,
        loads.graph_player_vertices,
        loads.graph_build,
    ):
        load(spark, source_dir, output_dir)
    return output_dir


def test_build_deduplicates_box_scores_once(spark, sources):
    with patch.object(
        box_scores, "last_per_key", wraps=box_scores.last_per_key
    ) as deduplicate_spy:
        loads.graph_build(spark, sources(game_details=LINES, games=[], teams=[]))
    deduplicate_spy.assert_called_once()


def test_player_vertex_totals_include_duplicate_rows(spark, graph_dir):
    players_df = PLAYER.read(loads.StoredGraph(spark, graph_dir).vertices.read())
    totals_df = players_df.select("player_name", "number_of_games", "total_points")
    assert collect_sorted_rows(totals_df) == [("a", 3, 40), ("b", 2, 0), ("c", 1, None)]


def test_player_pair_can_have_teammate_and_opponent_edges(spark, graph_dir):
    edges_df = PLAYER_PAIR.read(loads.StoredGraph(spark, graph_dir).edges.read())
    assert collect_sorted_rows(
        edges_df.drop("subject_type", "object_type", "properties")
    ) == [
        ("2", "1", "plays_against", 1, 0, 20),
        ("2", "1", "shares_team", 1, 0, 10),
        ("3", "1", "plays_against", 1, None, 10),
        ("3", "2", "plays_against", 1, None, 0),
    ]


def test_reports_read_only_from_stored_graph(spark, graph_dir):
    def run_report(job):
        return job(spark, "no-sources", graph_dir)

    assert collect_sorted_rows(run_report(reports.graph_vertex_counts)) == [
        ("game", 1),
        ("player", 3),
        ("team", 1),
    ]
    assert [
        tuple(row) for row in run_report(reports.graph_player_max_points).collect()
    ] == [("a", 20), ("b", 0)]
    records_df = run_report(reports.graph_player_team_records).select(
        "player_name", "team_id", "game_count", "known_games"
    )
    assert collect_sorted_rows(records_df) == [
        ("a", 1, 2, 1),
        ("b", 1, 1, 1),
        ("b", 2, 1, 0),
        ("c", 2, 1, 1),
    ]
    ratios_df = run_report(reports.graph_neighbor_profile).select(
        "player_name", "games_per_point"
    )
    assert collect_sorted_rows(ratios_df) == [
        ("b", 2.0),
        ("b", 2.0),
        ("c", None),
        ("c", None),
    ]


def test_dangling_edge_check_matches_on_vertex_id_and_type(spark, graph_dir):
    dangling_df = reports.graph_dangling_edges(spark, "no-sources", graph_dir)
    assert collect_sorted_rows(
        dangling_df.select("object_type", "object_identifier").distinct()
    ) == [("game", "2"), ("team", "1")]


def test_merge_retracts_corrected_games_and_is_idempotent(
    spark, sources, warehouse_dir
):
    def run_merge(rows):
        return collect_sorted_rows(
            graph_pair_edges_merge(
                spark, sources(game_details=rows), warehouse_dir, date(2020, 1, 2)
            )
        )

    assert {edge[-1] for edge in run_merge(LINES)} == {"kept"}
    reloaded_rows = [*LINES, line(1, 3, "Y", None, loaded=2)]
    assert {edge[-1] for edge in run_merge(reloaded_rows)} == {"kept"}

    corrected_rows = [
        *reloaded_rows,
        line(2, 2, "X", None, loaded=5),
        line(1, 2, "X", None, loaded=5),
    ]
    expected = [
        ("2", "1", "shares_team", 2, None, 30, "updated"),
        ("3", "1", "plays_against", 1, None, 10, "kept"),
        ("3", "2", "plays_against", 1, None, None, "updated"),
    ]
    assert run_merge(corrected_rows) == expected
    files_before = list_data_files(warehouse_dir)
    assert run_merge(corrected_rows) == expected
    assert list_data_files(warehouse_dir) == files_before


def test_remainder_of_partial_load_merges_separately_and_rewrites_only_affected_game(
    spark, sources, warehouse_dir
):
    graph_pair_edges_merge(spark, sources(game_details=LINES[:-1]), warehouse_dir)
    edges_df = graph_pair_edges_merge(
        spark, sources(game_details=LINES[-1:]), warehouse_dir
    )
    assert [edge[-1] for edge in collect_sorted_rows(edges_df)] == [
        "inserted",
        "kept",
        "kept",
        "kept",
    ]
    assert sorted(stored_tables(warehouse_dir)["pair_totals"]["part"].to_pylist()) == [
        0,
        0,
        0,
        1,
    ]


def test_published_merge_matches_full_load(spark, sources, warehouse_dir, graph_dir):
    source_rows = [*LINES[:-1], {**LINES[-1], "loaded_at": datetime(2020, 1, 9)}]
    graph_pair_edges_merge(
        spark,
        sources(game_details=source_rows),
        warehouse_dir,
        date(2020, 1, 2),
        publish=True,
    )
    merged_df, full_load_df = (
        PLAYER_PAIR.read(loads.StoredGraph(spark, root).edges.read())
        for root in (warehouse_dir, graph_dir)
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(full_load_df)
