"""Jobs that write the daily cumulative ``all_users`` table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.arrays import first_element, last_element
from chronomart.functions.bitsets import bit_mask
from chronomart.functions.times import ONE_DAY, timestamp_ntz_literal
from chronomart.operators.calendar import filter_time_window
from chronomart.operators.cumulative import (
    CumulativeTableSpec,
    build_next_snapshot,
    prune_entities,
)
from chronomart.plans.activity.model import (
    LAST_DATE,
    filter_active_events,
    activity_histories,
)
from chronomart.plans.quality.source_checks import require_ready
from chronomart.sources.inputs import read_source
from chronomart.sources.tables import TableSpec
from chronomart.sources.warehouse import Warehouse

ACTIVE_DATES = CumulativeTableSpec(["user_id"], "snapshot_date", "dates_active")

# Audit columns: the IDs of the loads that inserted and last updated a row. Null for regular daily loads.
LOAD_COLUMNS = ("added_in_load", "changed_in_load")

ALL_USERS = TableSpec(
    "all_users",
    """user_id bigint, first_active_date date, last_active_date date, dates_active array<date>,
    days_since_active int, is_active boolean, snapshot_date date, added_in_load int, changed_in_load int""",
    partition_by="snapshot_date",
    entity=["user_id"],
)
ACTIVITY_MASKS = TableSpec(
    "activity_masks",
    "user_id bigint, month_start date, day_mask int",
    partition_by="month_start",
)


def users_cumulative_activity(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: date = LAST_DATE,
    buckets: int | None = None,
    require_inputs: bool = False,
) -> DataFrame:
    """Incrementally load one day into ``all_users`` and return the stored snapshot.

    Reads only the previous snapshot and the events for ``day``. A new table bootstraps the previous
    snapshot from the source; an existing table must already contain it. With ``buckets``, a new table
    is bucketed by user, which avoids shuffling the stored histories. With ``require_inputs``, the load
    fails if the day's events are missing or too few.
    """
    if require_inputs:
        require_ready(spark, source_dir, day, ["user_events"])
    users_table = Warehouse(spark, warehouse_dir).snapshots(ALL_USERS, buckets)
    previous_day = day - ONE_DAY
    if users_table.is_new():
        users_table.store(
            previous_day,
            users_table.align(
                build_snapshot_rows(
                    activity_histories(spark, source_dir, previous_day), previous_day
                )
            ),
        )
    events = filter_time_window(
        read_source(spark, source_dir, "user_events"), "event_time", day, day + ONE_DAY
    )
    daily_activity = (
        filter_active_events(events)
        .select("user_id")
        .distinct()
        .withColumns({"snapshot_date": F.lit(day), "dates_active": F.array(F.lit(day))})
    )
    users_table.store(
        day,
        build_snapshot_rows(
            build_next_snapshot(
                users_table.snapshot(previous_day),
                users_table.align(daily_activity),
                ACTIVE_DATES,
            ),
            day,
        ),
    )
    return users_table.snapshot(day).drop(*LOAD_COLUMNS)


def users_cumulative_prune(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: date = LAST_DATE,
    max_idle_days: int = 30,
) -> DataFrame:
    """Overwrite the snapshot for ``day``, dropping users who requested deletion or are long inactive.

    The next day's load builds on this snapshot, so pruned users are no longer carried forward. A new
    table bootstraps the snapshot from the source.
    """
    deletion_requests = read_source(spark, source_dir, "user_deletions")
    deleted_users = deletion_requests.filter(
        F.col("requested_at") < timestamp_ntz_literal(day + ONE_DAY)
    )
    users_table = Warehouse(spark, warehouse_dir).snapshots(ALL_USERS)
    snapshot = (
        build_snapshot_rows(activity_histories(spark, source_dir, day), day)
        if users_table.is_new()
        else users_table.snapshot(day)
    )
    users_table.replace_partitions(
        [day],
        prune_entities(
            snapshot, deleted_users, ["user_id"], "days_since_active", max_idle_days
        ),
    )
    return users_table.snapshot(day).select(
        "user_id", "dates_active", "days_since_active"
    )


def users_activity_bitmasks(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store each user's monthly activity as an integer bitmask, where bit 0 is the first of the month.

    This is the most compact form of the history. Unlike a date array, it does not need to be carried
    forward every day, and active days and streaks can be counted with bitwise operations.
    """
    activity_date = F.col("activity_date")
    mask_table = Warehouse(spark, warehouse_dir).table(ACTIVITY_MASKS)
    mask_table.rebuild(
        filter_active_events(read_source(spark, source_dir, "user_events"))
        .groupBy("user_id", F.trunc(activity_date, "month").alias("month_start"))
        .agg(F.bit_or(bit_mask(F.dayofmonth(activity_date) - 1)).alias("day_mask"))
    )
    mask = F.col("day_mask")
    streak_starts = mask.bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1)))
    return mask_table.read().withColumns(
        {"active_days": F.bit_count(mask), "streaks": F.bit_count(streak_starts)}
    )


def build_snapshot_rows(histories: DataFrame, day: date | Column) -> DataFrame:
    """Derive the remaining snapshot columns for ``day`` from each user's ``dates_active``."""
    last_active = last_element("dates_active")
    return histories.withColumns(
        {
            "first_active_date": first_element("dates_active"),
            "last_active_date": last_active,
            "days_since_active": F.datediff(F.lit(day), last_active),
            "is_active": last_active == day,
            "snapshot_date": F.lit(day),
            **{
                name: F.lit(None)
                for name in LOAD_COLUMNS
                if name not in histories.columns
            },
        }
    )
