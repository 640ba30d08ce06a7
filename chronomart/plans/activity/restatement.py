"""Restatement of the daily cumulative ``all_users`` table for late-arriving events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.arrays import sorted_distinct
from chronomart.functions.comparison import null_safe_isin
from chronomart.functions.times import ONE_DAY, date_range
from chronomart.operators.calendar import arrival_window_conditions, periods_between
from chronomart.plans.activity.loads import ALL_USERS, LOAD_COLUMNS, build_snapshot_rows
from chronomart.plans.activity.model import LAST_DATE, filter_active_events
from chronomart.scratch import materialize
from chronomart.sources.inputs import read_source
from chronomart.sources.snapshot_tables import SnapshotTable
from chronomart.sources.tables import TableSpec
from chronomart.sources.warehouse import Warehouse

EARLY_ACTIVITY = TableSpec(
    "early_activity",
    "user_id bigint, activity_date date, load int",
    partition_by="load",
)


def users_late_events_restatement(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = date(2024, 3, 7),
    last_day: date = LAST_DATE,
) -> DataFrame:
    """Load ``all_users`` in arrival order, restating the snapshots affected by late-arriving events.

    Load 0 processes events received through ``first_day``, each subsequent load adds one day through
    ``last_day``, and a final load processes the rest. Future-dated activity caused by clock skew is
    staged in a separate table. Returns all snapshots, with the loads that inserted and last updated each row.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    users_table = warehouse.snapshots(ALL_USERS)
    early_activity_table = warehouse.snapshots(EARLY_ACTIVITY)
    active_events = filter_active_events(read_source(spark, source_dir, "user_events"))
    days = date_range(first_day, last_day)
    arrival_windows = arrival_window_conditions(
        "received_at", [day + ONE_DAY for day in days]
    )
    for load_id, (day, in_arrival_window) in enumerate(
        zip([*days, last_day], arrival_windows)
    ):
        pending = early_activity_table.snapshot(load_id - 1 if load_id else None).drop(
            "load"
        )
        incoming = (
            active_events.filter(in_arrival_window)
            .select(pending.columns)
            .unionByName(pending)
        )
        merge_activity(users_table, incoming, day, load_id)
        early_activity_table.store(
            load_id, incoming.filter(F.col("activity_date") > day).distinct()
        )
    return users_table.read().select(
        "user_id", "snapshot_date", "dates_active", "days_since_active", *LOAD_COLUMNS
    )


def merge_activity(
    users_table: SnapshotTable,
    incoming: DataFrame,
    end_date: date,
    load_id: int | None = None,
) -> None:
    """Merge incoming ``user_id`` and ``activity_date`` pairs into the snapshots, extending them through ``end_date``.

    Dates already in the latest snapshot are ignored. Snapshots before the earliest new date are
    neither read nor written.
    """
    latest_date = users_table.latest_period()
    end_date = max(end_date, latest_date or end_date)
    latest_snapshot = users_table.snapshot(latest_date)
    in_range_activity = incoming.filter(F.col("activity_date") <= end_date)
    incoming_dates = in_range_activity.groupBy("user_id").agg(
        sorted_distinct("activity_date").alias("dates")
    )
    existing_dates = F.coalesce("dates_active", F.array())
    new_dates = incoming_dates.join(latest_snapshot, "user_id", "left").select(
        "user_id", F.array_except("dates", existing_dates).alias("dates")
    )
    new_activity = materialize(
        users_table.admit(new_dates.filter(F.size("dates") > 0)), "late-activity"
    )

    appended_days = date_range(
        latest_date + ONE_DAY if latest_date else end_date, end_date
    )
    (earliest_date,) = new_activity.agg(F.min(F.array_min("dates"))).first()
    affected_days = {
        *appended_days,
        *(date_range(earliest_date, end_date) if earliest_date else ()),
    } - _find_missing_snapshot_dates(users_table, earliest_date)
    carried_forward = latest_snapshot.withColumn(
        "snapshot_date", F.explode(F.lit(appended_days).cast("array<date>"))
    )
    carried_forward = carried_forward.withColumns(
        dict.fromkeys(LOAD_COLUMNS, F.lit(load_id))
    )
    base_snapshots = users_table.read_partitions(
        affected_days - set(appended_days)
    ).unionByName(carried_forward)
    snapshot_date = F.col("snapshot_date")
    updates = (
        new_activity.withColumn(
            "snapshot_date",
            F.explode(periods_between(F.array_min("dates"), F.lit(end_date))),
        )
        .filter(null_safe_isin(snapshot_date, affected_days))
        .withColumn(
            "dates",
            F.filter("dates", lambda activity_date: activity_date <= snapshot_date),
        )
    )
    restated = base_snapshots.join(
        updates, ["user_id", "snapshot_date"], "full"
    ).withColumns(
        {
            "added_in_load": F.when(F.col("dates_active").isNull(), load_id).otherwise(
                F.col("added_in_load")
            ),
            "changed_in_load": F.when(F.col("dates").isNotNull(), load_id).otherwise(
                F.col("changed_in_load")
            ),
            "dates_active": F.sort_array(
                F.array_union(existing_dates, F.coalesce("dates", F.array()))
            ),
        }
    )
    users_table.replace_partitions(
        affected_days, build_snapshot_rows(restated, snapshot_date)
    )


def _find_missing_snapshot_dates(
    users_table: SnapshotTable, since: date | None
) -> set[date]:
    """Return the dates from the earliest activity up to the first snapshot of a table bootstrapped mid-history."""
    first_partition = min(users_table.partitions(), default=None)
    if not (first_partition and since and since < first_partition):
        return set()
    (first_active_date,) = (
        users_table.read_partitions([first_partition])
        .agg(F.min("first_active_date"))
        .first()
    )
    return set(
        date_range(first_active_date or first_partition, first_partition - ONE_DAY)
    )
