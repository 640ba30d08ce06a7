"""SCD Type 2 history of each actor's name, quality class and active status.

The history is derived from the actors table in the same warehouse. If that table does not exist,
the required snapshots are computed from the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.tiers import TIER_LABELS
from chronomart.operators.cumulative import count_state_transitions
from chronomart.operators.scd2 import Dimension, scd2_backfill
from chronomart.plans.actors import model
from chronomart.plans.history import merge_generation
from chronomart.sources.inputs import read_source
from chronomart.sources.tables import TableSpec
from chronomart.sources.warehouse import Warehouse

ACTOR_DIMENSION = Dimension(
    ["actor_id"],
    "current_year",
    ["actor_name", "quality_class", "is_active"],
    "start_year",
    "end_year",
)

ACTOR_HISTORY = TableSpec(
    "actor_history",
    """actor_id string, actor_name string, quality_class string, is_active boolean, start_year int,
    end_year int, current_year int""",
    partition_by="current_year",
    key=("actor_id", "start_year"),
    labels={"quality_class": TIER_LABELS},
)


def actors_scd_backfill(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    year: int = 1981,
) -> DataFrame:
    """Backfill the SCD Type 2 history table from all actor snapshots through ``year``."""
    warehouse = Warehouse(spark, warehouse_dir)
    history_table = warehouse.snapshots(ACTOR_HISTORY)
    history_table.store(year, _build_full_history(warehouse, source_dir, year))
    return history_table.snapshot(year)


def actors_scd_increment(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    year: int = 1982,
) -> DataFrame:
    """Merge the actors snapshot for ``year`` into the previous year's stored history.

    A new table is first backfilled through the previous year.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    history_table = warehouse.snapshots(ACTOR_HISTORY)
    if history_table.is_new():
        history_table.store(
            year - 1, _build_full_history(warehouse, source_dir, year - 1)
        )
    merge_generation(
        history_table,
        ACTOR_DIMENSION,
        _snapshot(warehouse, source_dir, year),
        year - 1,
        year,
    )
    return history_table.snapshot(year)


def actor_class_transitions(
    spark: SparkSession, source_dir: str, last_year: int | None = None
) -> DataFrame:
    """Count yearly transitions between quality classes, treating a year without films as ``inactive``.

    ``last_year`` defaults to the latest year with a film.
    """
    credits = read_source(spark, source_dir, "actor_films")
    end_year = last_year or credits.select(F.max("year")).scalar()
    state = F.when(F.col("is_active"), F.col("quality_class")).otherwise("inactive")
    transitions = count_state_transitions(
        model.build_all_snapshots(credits, end_year),
        ["actor_id"],
        "current_year",
        state,
    )
    return transitions.withColumnsRenamed(
        {"current_year": "year", "entity_count": "actor_count"}
    )


def _build_full_history(
    warehouse: Warehouse, source_dir: str, last_year: int
) -> DataFrame:
    actors_table = warehouse.snapshots(model.ACTORS)
    if actors_table.is_new():
        credits = read_source(warehouse.spark, source_dir, "actor_films").filter(
            F.col("year") <= last_year
        )
        return scd2_backfill(
            model.build_all_snapshots(credits, last_year),
            ACTOR_DIMENSION,
            by_entity=True,
        )
    return scd2_backfill(actors_table.snapshots_through(last_year), ACTOR_DIMENSION)


def _snapshot(warehouse: Warehouse, source_dir: str, year: int) -> DataFrame:
    actors_table = warehouse.snapshots(model.ACTORS)
    if actors_table.is_new():
        return model.build_snapshot(
            read_source(warehouse.spark, source_dir, "actor_films"), year
        )
    return actors_table.snapshot(year)
