"""Year-by-year replay of the actors table and its SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.operators.calendar import count_rows_per_period
from chronomart.operators.scd2 import scd2_increment
from chronomart.plans.actors import model
from chronomart.plans.actors.history import ACTOR_HISTORY, ACTOR_DIMENSION
from chronomart.plans.replay import replay_in_runs
from chronomart.scratch import materialize
from chronomart.sources.inputs import read_source
from chronomart.sources.warehouse import Warehouse


def actors_history_replay(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    years_per_run: int = 8,
) -> DataFrame:
    """Load each year's actors snapshot and history, and return the snapshots joined to their final SCD versions.

    Years are processed in batches of ``years_per_run``, each resuming from the stored state.
    Late-arriving credits restate both tables from their year onward.
    """
    credits = read_source(spark, source_dir, "actor_films")
    warehouse = Warehouse(spark, warehouse_dir)
    # Skip the checks: entries are grouped by actor and year, so no step can violate a key constraint.
    actors_table, history_table = (
        warehouse.snapshots(spec.unchecked()) for spec in (model.ACTORS, ACTOR_HISTORY)
    )
    entries = materialize(model.year_entries(credits), "year-entries", "current_year")

    def build_next_snapshot(previous_year: int | None, year: int) -> DataFrame:
        new_entries = actors_table.align(entries.filter(F.col("current_year") == year))
        return model.next_snapshot(actors_table.snapshot(previous_year), new_entries)

    def build_next_history(previous_year: int | None, year: int) -> DataFrame:
        return scd2_increment(
            history_table.snapshot(previous_year),
            actors_table.snapshot(year),
            ACTOR_DIMENSION,
            year - 1,
        )

    row_counts = count_rows_per_period(credits, "year")
    if known_years := {*row_counts, *actors_table.partitions()}:
        years = range(min(known_years), max(known_years) + 1)
        replay_in_runs(
            {actors_table: build_next_snapshot, history_table: build_next_history},
            years,
            row_counts,
            years_per_run,
        )
    versions = history_table.snapshot(history_table.latest_period()).select(
        "actor_id", "start_year", "end_year"
    )
    versions_by_year = versions.withColumn(
        "current_year", F.explode(F.sequence("start_year", "end_year"))
    )
    snapshots = actors_table.read().drop(*model.FILMOGRAPHY.totals)
    return snapshots.join(versions_by_year, ["actor_id", "current_year"]).select(
        *snapshots.columns, "start_year", "end_year"
    )
