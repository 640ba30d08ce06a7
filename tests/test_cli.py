from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from chronomart.cli import build_parser, main
from chronomart.discovery import discover_all_jobs
from tests.comparison import collect_sorted_rows


def test_job_parameters_are_parsed_as_typed_options():
    def parse(command_line):
        return build_parser().parse_args([*command_line.split(), "--source-dir", "raw"])

    assert parse("players_cumulative_load --season 2005 --buckets 64").buckets == 64
    assert parse("warehouse_metrics_run --run-date 2024-01-31").run_date == date(
        2024, 1, 31
    )
    assert parse("warehouse_metrics_run --redo").redo is True
    assert parse("user_monthly_snapshots --months 2024-01-01 2024-02-01").months == [
        date(2024, 1, 1),
        date(2024, 2, 1),
    ]
    assert parse("graph_player_pagerank").damping == 0.85


@pytest.mark.parametrize("layout", [[], ["--buckets", "2"]], ids=["plain", "clustered"])
def test_cli_loads_queries_and_rejects_out_of_sequence_load(
    spark, sources, warehouse_dir, tmp_path, capsys, layout
):
    seasons = [{"player_name": "a", "season": 2000, "pts": 21.0}]
    dir_args = [
        "--source-dir",
        sources(player_seasons=seasons),
        "--warehouse-dir",
        warehouse_dir,
    ]
    assert main(["players_cumulative_load", *dir_args, *layout]) == 0
    assert "star" in capsys.readouterr().out

    query = "SELECT current_season, season FROM players JOIN player_seasons USING (player_name)"
    assert (
        main(["sql", *dir_args, "--query", query, "--output", str(tmp_path / "answer")])
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        (2000, 2000),
        (2001, 2000),
    ]

    assert main(["players_cumulative_load", *dir_args, "--season", "2010"]) == 1
    assert "2009 is not stored" in capsys.readouterr().err


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_all_jobs() if f"`{name}`" not in readme] == []
