"""Jobs that write the cumulative actors table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.operators.skew import HotKeys
from chronomart.plans.actors import model
from chronomart.plans.actors.model import ACTORS, FILMOGRAPHY
from chronomart.sources.inputs import read_source
from chronomart.sources.warehouse import Warehouse


def actors_cumulative_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    year: int = 1982,
    buckets: int | None = None,
) -> DataFrame:
    """Incrementally load one year into the actors table and return the stored snapshot.

    Reads only the previous snapshot and the credits for ``year``. A new table bootstraps the previous
    snapshot from the source; an existing table must already contain it. With ``buckets``, a new table
    is bucketed by actor, which avoids shuffling the stored film arrays.
    """
    credits = read_source(spark, source_dir, "actor_films")
    actors_table = Warehouse(spark, warehouse_dir).snapshots(ACTORS, buckets)
    if actors_table.is_new():
        actors_table.store(
            year - 1, actors_table.align(model.build_snapshot(credits, year - 1))
        )
    entries = model.year_entries(credits.filter(F.col("year") == year))
    actors_table.store(
        year,
        model.next_snapshot(
            actors_table.snapshot(year - 1), actors_table.align(entries)
        ),
    )
    return actors_table.snapshot(year).drop(*FILMOGRAPHY.totals)


def actors_cumulative_backfill(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild all snapshots of the actors table through the latest year with a film."""
    credits = read_source(spark, source_dir, "actor_films")
    actors_table = Warehouse(spark, warehouse_dir).snapshots(ACTORS)
    actors_table.rebuild(
        model.build_all_snapshots(
            credits,
            credits.select(F.max("year")).scalar(),
            HotKeys(credits, ["actorid"]),
        )
    )
    return actors_table.read().drop(*FILMOGRAPHY.totals)
