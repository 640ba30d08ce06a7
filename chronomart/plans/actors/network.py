"""Co-star graph analytics. Both cast sizes and film counts per actor are heavily skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.operators.neighbors import approx_neighbor_counts
from chronomart.operators.pairs import estimate_group_sizes, generate_member_pairs
from chronomart.operators.separation import separation
from chronomart.operators.skew import HotKeys
from chronomart.scratch import materialize
from chronomart.sources.inputs import read_source


def actor_costar_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build one edge per pair of co-stars, with the count and year range of their shared films."""
    credits = _read_credits(spark, source_dir).select("filmid", "actor_id", "year")
    return (
        generate_member_pairs(
            credits.distinct(),
            ["filmid"],
            ["actor_id"],
            estimate_group_sizes(credits, ["filmid"], ["actor_id"]),
        )
        .groupBy(
            F.col("subject.actor_id").alias("subject_id"),
            F.col("object.actor_id").alias("object_id"),
        )
        .agg(
            F.count("*").alias("num_films"),
            F.min("subject.year").alias("first_year"),
            F.max("subject.year").alias("last_year"),
        )
    )


def actor_separation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each actor's degrees of separation from the actor with the most films, and the linking co-star."""
    casts = materialize(
        _read_credits(spark, source_dir).select("actor_id", "filmid").distinct(),
        "casts",
    )
    most_prolific = (
        casts.groupBy("actor_id").count().orderBy(F.desc("count"), "actor_id").limit(1)
    )
    return separation(casts, "actor_id", "filmid", most_prolific).withColumnRenamed(
        "via", "via_actor_id"
    )


def approx_actor_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each actor's distinct co-star count without generating actor pairs."""
    credits = _read_credits(spark, source_dir).select("actor_id", "filmid")
    neighbor_counts = approx_neighbor_counts(
        credits.distinct(), "actor_id", "filmid", HotKeys(credits, ["filmid"])
    )
    return neighbor_counts.withColumnsRenamed(
        {"group_count": "film_count", "approx_neighbors": "approx_costars"}
    )


def _read_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "actor_films").withColumnRenamed(
        "actorid", "actor_id"
    )
