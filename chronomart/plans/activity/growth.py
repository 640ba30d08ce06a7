"""User growth analytics: growth accounting, active users and cohort retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.operators.growth import (
    growth_accounting,
    rolling_actives,
    weekly_retention,
)
from chronomart.operators.sketches import build_distinct_sketches, estimate_distinct
from chronomart.plans.activity.model import (
    FIRST_DATE,
    LAST_DATE,
    filter_active_events,
    activity_histories,
)
from chronomart.sources.inputs import read_source
from chronomart.sources.tables import TableSpec
from chronomart.sources.warehouse import Warehouse

# Rolling window sizes for the active user counts, in days.
ACTIVE_WINDOW_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}

ACTIVE_USER_SKETCHES = TableSpec(
    "active_user_sketches", "activity_date date, device string, sketch binary"
)


def user_growth_accounting(
    spark: SparkSession, source_dir: str, last_date: date = LAST_DATE
) -> DataFrame:
    """Count new, retained, resurrected, churned and stale users per day."""
    state_counts = growth_accounting(
        activity_histories(spark, source_dir, last_date), last_date
    )
    return state_counts.withColumnRenamed("entity_count", "user_count")


def active_users_rolling(
    spark: SparkSession,
    source_dir: str,
    first_date: date = FIRST_DATE,
    last_date: date = LAST_DATE,
) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts, plus stickiness (DAU/MAU)."""
    counts = rolling_actives(
        activity_histories(spark, source_dir, last_date),
        ACTIVE_WINDOW_DAYS,
        first_date,
        last_date,
    )
    return counts.withColumn("stickiness", F.try_divide("daily_users", "monthly_users"))


def cohort_retention(
    spark: SparkSession, source_dir: str, last_date: date = LAST_DATE
) -> DataFrame:
    """Count how many users in each weekly cohort of new users are active in each subsequent week."""
    cohorts = weekly_retention(
        activity_histories(spark, source_dir, last_date), last_date
    )
    return cohorts.withColumnRenamed("active_entities", "active_users")


def approx_active_users(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write active user sketches per day and device, then merge them to estimate distinct users.

    Returns estimates at day, week and month grain, for each device and for an ``all`` devices rollup.
    """
    sketch_table = Warehouse(spark, warehouse_dir).table(ACTIVE_USER_SKETCHES)
    sketch_table.rebuild(
        build_daily_sketches(read_source(spark, source_dir, "user_events"))
    )
    activity_date = F.col("activity_date")
    period_starts = {
        "day": activity_date,
        "week": F.trunc(activity_date, "week"),
        "month": F.trunc(activity_date, "month"),
    }
    period_sketches = (
        sketch_table.read()
        .withColumns(period_starts)
        .unpivot(["device", "sketch"], list(period_starts), "grain", "period_start")
        .withColumn("device", F.explode(F.array("device", F.lit("all"))))
    )
    return estimate_distinct(
        period_sketches, ["grain", "period_start", "device"]
    ).withColumnRenamed("estimate", "approx_users")


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Build a distinct-count sketch of active users per day and device from batch or streaming events."""
    return build_distinct_sketches(
        filter_active_events(events).fillna("unknown", "device"),
        ["activity_date", "device"],
        "user_id",
    )
