"""Schema and snapshot builders for the cumulative actors table.

Actors are keyed by ID, so actors who share a name stay separate and a renamed actor keeps one row.
The quality class is derived from two running totals rather than the film array. An incremental load
therefore reclassifies an actor in constant time, and a job that needs only the classes never collects
a prolific actor's films.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.functions.tiers import TIER_LABELS, classify_tier
from chronomart.operators import cumulative
from chronomart.operators.cumulative import CumulativeTableSpec
from chronomart.operators.skew import HotKeys
from chronomart.sources.tables import TableSpec

# Exclusive lower bounds on mean rating for the star, good and average classes.
RATING_THRESHOLDS = (8, 7, 6)

FILM_FIELDS = ("film", "votes", "rating", "filmid")

FILMOGRAPHY = CumulativeTableSpec(
    ["actor_id"],
    "current_year",
    "films",
    attributes=["actor_name"],
    totals=["rating_sum", "rating_count"],
)

ACTORS = TableSpec(
    "actors",
    """actor_id string, actor_name string,
    films array<struct<film: string, votes: int, rating: float, filmid: string>>,
    quality_class string, is_active boolean, current_year int,
    rating_sum double, rating_count bigint""",
    partition_by="current_year",
    entity=["actor_id"],
    key=("actor_id", "current_year"),
    labels={"quality_class": TIER_LABELS},
)


def build_snapshot(credits: DataFrame, year: int) -> DataFrame:
    """Build the snapshot for ``year`` directly from the credits."""
    return _with_quality_class(
        cumulative.build_snapshot_at(year_entries(credits), FILMOGRAPHY, year)
    )


def next_snapshot(previous_snapshot: DataFrame, entries: DataFrame) -> DataFrame:
    """Build the next snapshot from ``previous_snapshot`` and the new year's :func:`year_entries`."""
    return _with_quality_class(
        cumulative.build_next_snapshot(previous_snapshot, entries, FILMOGRAPHY)
    )


def build_all_snapshots(
    credits: DataFrame, last_year: int | Column, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Build all snapshots through ``last_year``, with the same result as yearly incremental loads.

    To mitigate skew, snapshots for the ``actorid`` values in ``hot_keys`` are distributed across tasks by year.
    """
    if not (hot_keys and hot_keys.shards):
        return _with_quality_class(
            cumulative.backfill(
                year_entries(credits),
                FILMOGRAPHY,
                last_year,
                source_rows=credits.count(),
            )
        )
    is_hot_key = hot_keys.shard_count(["actorid"]) > 1
    hot_key_snapshots = cumulative.distributed_backfill(
        year_entries(credits.filter(is_hot_key)), FILMOGRAPHY, last_year
    )
    return build_all_snapshots(credits.filter(~is_hot_key), last_year).unionByName(
        _with_quality_class(hot_key_snapshots)
    )


def year_entries(credits: DataFrame) -> DataFrame:
    """Deduplicate credits and aggregate them per actor and year, keeping the lexicographically greatest name."""
    sorted_films = F.sort_array(
        F.collect_list(F.struct("filmid", F.struct(*FILM_FIELDS).alias("film")))
    )
    return (
        credits.filter(F.col("year").isNotNull())
        # Duplicate credits are exact copies, so titles can be left out of the key and pruned when unused.
        .dropDuplicates(["actorid", "filmid", "actor", "year", "rating"])
        .groupBy(
            F.col("actorid").alias("actor_id"), F.col("year").alias("current_year")
        )
        .agg(
            F.max("actor").alias("actor_name"),
            F.coalesce(F.sum("rating"), F.lit(0.0)).alias("rating_sum"),
            F.count("rating").alias("rating_count"),
            sorted_films["film"].alias("films"),
        )
    )


def _with_quality_class(snapshots: DataFrame) -> DataFrame:
    mean_rating = F.try_divide("rating_sum", "rating_count")
    return snapshots.withColumn(
        "quality_class", classify_tier(mean_rating, RATING_THRESHOLDS)
    )
