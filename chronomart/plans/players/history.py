"""SCD Type 2 history of each player's scoring class and active status.

The history starts at ``FIRST_SEASON`` and is derived from whichever players table in the same warehouse
has the latest snapshot. If neither table exists, the required snapshots are computed from the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.tiers import TIER_LABELS
from chronomart.operators.scd2 import Dimension, scd2_backfill
from chronomart.plans.history import merge_generation
from chronomart.plans.players import model
from chronomart.plans.players.model import BACKFILLED_PLAYERS, FIRST_SEASON, PLAYERS
from chronomart.sources.inputs import read_source
from chronomart.sources.snapshot_tables import SnapshotTable
from chronomart.sources.tables import TableSpec
from chronomart.sources.warehouse import Warehouse

PLAYER_DIMENSION = Dimension(
    ["player_name"],
    "current_season",
    ["scoring_class", "is_active"],
    "start_season",
    "end_season",
)

PLAYER_HISTORY = TableSpec(
    "player_history",
    """player_name string, scoring_class string, is_active boolean, start_season int,
    end_season int, current_season int""",
    partition_by="current_season",
    key=("player_name", "start_season"),
    labels={"scoring_class": TIER_LABELS},
)


def player_scd_backfill(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    season: int = 2021,
) -> DataFrame:
    """Build and store the SCD Type 2 history from all player snapshots through ``season``."""
    warehouse = Warehouse(spark, warehouse_dir)
    history = warehouse.snapshots(PLAYER_HISTORY)
    history.store(season, _build_full_history(warehouse, source_dir, season))
    return history.snapshot(season)


def player_scd_increment(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    season: int = 2022,
) -> DataFrame:
    """Merge the player snapshot for ``season`` into the previous season's stored history.

    A new history table is first backfilled through the previous season.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    history = warehouse.snapshots(PLAYER_HISTORY)
    if history.is_new():
        history.store(
            season - 1, _build_full_history(warehouse, source_dir, season - 1)
        )
    merge_generation(
        history,
        PLAYER_DIMENSION,
        _snapshot(warehouse, source_dir, season),
        season - 1,
        season,
    )
    return history.snapshot(season)


def _find_latest_players_table(warehouse: Warehouse) -> SnapshotTable | None:
    tables = [
        table
        for table in map(warehouse.snapshots, (BACKFILLED_PLAYERS, PLAYERS))
        if not table.is_new()
    ]
    return max(tables, key=SnapshotTable.latest_period, default=None)


def _build_full_history(
    warehouse: Warehouse, source_dir: str, last_season: int
) -> DataFrame:
    if players := _find_latest_players_table(warehouse):
        return scd2_backfill(
            model.rebase_snapshots(
                players.snapshots_through(last_season), FIRST_SEASON
            ),
            PLAYER_DIMENSION,
        )
    seasons = read_source(warehouse.spark, source_dir, "player_seasons").filter(
        F.col("season") <= last_season
    )
    snapshots = model.build_backfill_snapshots(
        seasons, FIRST_SEASON, last_season, attributes=False
    )
    return scd2_backfill(snapshots, PLAYER_DIMENSION, by_entity=True)


def _snapshot(warehouse: Warehouse, source_dir: str, season: int) -> DataFrame:
    if players := _find_latest_players_table(warehouse):
        return model.rebase_snapshots(players.snapshot(season), FIRST_SEASON)
    seasons = read_source(warehouse.spark, source_dir, "player_seasons")
    return model.rebase_snapshots(
        model.build_snapshot(seasons, season, attributes=False), FIRST_SEASON
    )
