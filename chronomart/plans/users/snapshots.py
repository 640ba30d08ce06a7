"""Alternatives to SCD Type 2 for modeling users: snapshots, a change feed, and SCD Types 0, 1 and 3."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.operators import snapshots
from chronomart.operators.calendar import collect_distinct_periods
from chronomart.operators.scd2 import scd2_backfill
from chronomart.plans.layouts import compare_layouts
from chronomart.plans.users.model import (
    PROFILE_DIMENSION,
    PROFILE_COLUMNS,
    USER_ATTRIBUTES,
    build_user_dimension,
)
from chronomart.sources.inputs import SOURCE_SCHEMAS, read_source
from chronomart.sources.tables import Table, TableSpec
from chronomart.sources.warehouse import Warehouse

USERS_BY_MONTH = TableSpec(
    "users_by_month",
    f"snapshot_month date, {SOURCE_SCHEMAS['user_snapshots']}",
    partition_by="snapshot_month",
)
DAILY_PROFILES = TableSpec(
    "daily_profiles",
    f"{PROFILE_COLUMNS}, snapshot_date date",
    partition_by="snapshot_date",
)
USER_CHANGES = TableSpec(
    "user_changes", f"{PROFILE_COLUMNS}, change_period date, operation string"
)
PROFILE_VERSIONS = TableSpec(
    "profile_versions", f"{PROFILE_COLUMNS}, start_date date, end_date date"
)


def user_monthly_snapshots(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    months: Sequence[date] = (),
) -> DataFrame:
    """Store each month's last dump as a full monthly snapshot of the dimension, and return all snapshots.

    If ``months`` is given, only those partitions are overwritten. Any date within a month identifies it.
    """
    table = Warehouse(spark, warehouse_dir).table(USERS_BY_MONTH)
    overwrite_months(table, _read_dumps(spark, source_dir), months)
    return table.read()


def overwrite_months(
    table: Table, dumps: DataFrame, months: Sequence[date] = ()
) -> None:
    """Overwrite each partition in ``months`` with that month's last dump. Defaults to all months with a dump."""
    last_dump_dates = {
        day.replace(day=1): day
        for day in collect_distinct_periods(dumps, "snapshot_date")
    }
    target_months = [month.replace(day=1) for month in months] or list(last_dump_dates)
    monthly_snapshots = (
        dumps.filter(
            F.col("snapshot_date").isin(
                [
                    last_dump_dates[month]
                    for month in target_months
                    if month in last_dump_dates
                ]
            )
        )
        .distinct()
        .withColumn("snapshot_month", F.trunc("snapshot_date", "month"))
    )
    table.replace_partitions(target_months, monthly_snapshots)


def user_latest_snapshot(
    spark: SparkSession, source_dir: str, as_of: date = date(2024, 2, 11)
) -> DataFrame:
    """Read the latest dump on or before ``as_of``, so that a missing dump does not produce an empty result."""
    return snapshots.get_latest_snapshot(
        _read_dumps(spark, source_dir), "snapshot_date", as_of
    ).distinct()


def user_scd0(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep each user's first recorded birthday (SCD Type 0), and flag users with conflicting later values."""
    original_values = snapshots.scd0(
        _read_dumps(spark, source_dir), build_user_dimension("birthday")
    )
    return original_values.withColumnRenamed("first_period", "first_date")


def user_scd1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep only each user's latest values (SCD Type 1), including users who no longer appear in the dumps."""
    latest_values = snapshots.scd1(
        _read_dumps(spark, source_dir), build_user_dimension(*USER_ATTRIBUTES)
    )
    return latest_values.withColumnRenamed("snapshot_date", "last_date")


def user_scd3(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep each user's original and current favorite food (SCD Type 3), and the date it last changed."""
    return snapshots.scd3(
        _read_dumps(spark, source_dir), build_user_dimension("favorite_food")
    ).withColumnsRenamed(
        {
            "first_period": "created_date",
            "original_favorite_food": "original_food",
            "current_favorite_food": "current_food",
            "last_change": "last_change_date",
        }
    )


def snapshot_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive a change feed of the inserts, updates and deletes between consecutive dumps."""
    feed = snapshots.change_feed(_read_dumps(spark, source_dir), PROFILE_DIMENSION)
    return feed.withColumnRenamed("change_period", "change_date")


def user_state_from_change_feed(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = date(2024, 2, 29),
) -> DataFrame:
    """Store the change feed instead of the dumps, and use it to reconstruct user state on ``as_of``."""
    feed_table = Warehouse(spark, warehouse_dir).table(USER_CHANGES)
    feed_table.rebuild(
        snapshots.change_feed(_read_dumps(spark, source_dir), PROFILE_DIMENSION)
    )
    return snapshots.apply_changes(
        feed_table.read(), PROFILE_DIMENSION, as_of
    ).withColumnRenamed("change_period", "unchanged_since")


def user_history_layout_sizes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store user profiles as daily snapshots, a change feed and an SCD2 table, and compare their sizes."""
    dumps = _read_dumps(spark, source_dir)
    layouts = {
        "daily_snapshots": (
            DAILY_PROFILES,
            dumps.select(
                "user_id", "snapshot_date", *PROFILE_DIMENSION.tracked
            ).distinct(),
        ),
        "change_feed": (USER_CHANGES, snapshots.change_feed(dumps, PROFILE_DIMENSION)),
        "type_2": (PROFILE_VERSIONS, scd2_backfill(dumps, PROFILE_DIMENSION)),
    }
    return compare_layouts(Warehouse(spark, warehouse_dir), layouts)


def attribute_change_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each attribute's change rate, which indicates how much storage an SCD2 table would save."""
    rates = snapshots.compute_change_rates(
        _read_dumps(spark, source_dir), build_user_dimension(*USER_ATTRIBUTES)
    )
    return rates.withColumnRenamed("changed_entities", "changed_users")


def _read_dumps(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "user_snapshots")
