"""Key, enum and partition readiness checks for the source tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronomart.errors import MissingInput
from chronomart.operators import quality
from chronomart.operators.merge import union_all
from chronomart.sources.inputs import read_source

SOURCE_KEYS = {
    "player_seasons": ("player_name", "season"),
    "actor_films": ("actorid", "filmid"),
    "games": ("game_id",),
    "game_details": ("game_id", "player_id"),
    "teams": ("team_id",),
    "user_events": ("event_id",),
    "raw_logs": ("txn_id",),
}

SOURCE_LABELS = {
    "user_events": {
        "event_type": ("login", "sent", "click", "purchase"),
        "device": ("phone", "desktop", "tablet", "watch", "tv"),
    },
    "game_details": {"start_position": ("F", "C", "G")},
    "campaigns": {"channel": ("push", "email", "sms", "in_app")},
}

# Maps each daily source to its date column and the key column whose distinct count measures partition size.
DAILY_SOURCES = {
    "user_snapshots": ("snapshot_date", "user_id"),
    "user_events": ("event_time", "event_id"),
}

# Lookback window used to estimate the size of a complete daily partition.
BASELINE_WINDOW = timedelta(days=14)


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report source keys that are duplicated or contain a null."""

    def build_report(table: str, key_columns: tuple[str, ...]) -> DataFrame:
        key_parts = [
            F.coalesce(F.col(name).cast("string"), F.lit("<null>"))
            for name in key_columns
        ]
        return quality.find_key_violations(
            read_source(spark, source_dir, table), key_columns
        ).select(
            F.lit(table).alias("table_name"),
            F.concat_ws("|", *key_parts).alias("key_text"),
            "violation",
            "row_count",
        )

    return union_all(
        build_report(table, key_columns) for table, key_columns in SOURCE_KEYS.items()
    )


def enum_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report values in the sources' enum columns that are not among the allowed values."""
    return union_all(
        quality.find_enum_violations(
            read_source(spark, source_dir, table), allowed_values
        ).select(F.lit(table).alias("table_name"), "*")
        for table, allowed_values in SOURCE_LABELS.items()
    )


def partition_readiness(
    spark: SparkSession,
    source_dir: str,
    first_date: date = date(2024, 1, 1),
    last_date: date = date(2024, 3, 11),
    min_share: float = 0.5,
) -> DataFrame:
    """Report for each date which daily sources are missing or underfilled, and whether loads may run."""
    all_ready = F.bool_and(F.col("status") == "ready").over(
        Window.partitionBy("partition_date")
    )
    reports = (
        _get_readiness_status(
            spark, source_dir, table, first_date, last_date, min_share
        )
        for table in DAILY_SOURCES
    )
    return union_all(reports).withColumn("may_run", all_ready)


def require_ready(
    spark: SparkSession,
    source_dir: str,
    day: date,
    tables: Iterable[str] = DAILY_SOURCES,
    min_share: float = 0.5,
) -> None:
    """Raise :class:`MissingInput` if a daily source is missing on ``day`` or underfilled relative to recent days."""
    for table in tables:
        recent_statuses = _get_readiness_status(
            spark, source_dir, table, day - BASELINE_WINDOW, day, min_share
        )
        status = recent_statuses.filter(F.col("partition_date") == day).first().status
        if status != "ready":
            raise MissingInput(f"{table} is {status} on {day}")


def _get_readiness_status(
    spark: SparkSession,
    source_dir: str,
    table: str,
    first_date: date,
    last_date: date,
    min_share: float,
) -> DataFrame:
    date_column, key_column = DAILY_SOURCES[table]
    df = read_source(spark, source_dir, table).select(
        F.col(date_column).cast("date").alias("partition_date"), key_column
    )
    status = quality.check_partition_status(
        df, "partition_date", key_column, first_date, last_date, min_share
    )
    return status.select(F.lit(table).alias("table_name"), "*")
