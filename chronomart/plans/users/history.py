"""The SCD Type 2 user dimension."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.times import ONE_DAY
from chronomart.operators import scd2
from chronomart.operators.calendar import count_rows_per_period
from chronomart.operators.quality import require_empty
from chronomart.plans.history import merge_generation
from chronomart.plans.replay import replay_in_runs
from chronomart.plans.users.model import (
    PROFILE_DIMENSION,
    PROFILE_COLUMNS,
    build_open_ended_history,
    build_user_dimension,
)
from chronomart.scratch import cached
from chronomart.sources.inputs import read_source
from chronomart.sources.snapshot_tables import SnapshotTable
from chronomart.sources.tables import TableSpec
from chronomart.sources.warehouse import Warehouse

USER_VERSIONS = TableSpec(
    "user_versions",
    f"{PROFILE_COLUMNS}, start_date date, end_date date, is_current boolean",
)
USER_HISTORY = TableSpec(
    "user_history",
    f"{PROFILE_COLUMNS}, start_date date, end_date date, as_of_date date",
    partition_by="as_of_date",
)


def user_scd2_open_ended(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the stored SCD2 dimension from all dumps, leaving current rows without an end date."""
    table = Warehouse(spark, warehouse_dir).table(USER_VERSIONS)
    with cached(
        build_open_ended_history(read_source(spark, source_dir, "user_snapshots"))
    ) as versions:
        require_empty(
            scd2.find_overlapping_versions(versions, PROFILE_DIMENSION),
            "a user's versions overlap",
        )
        table.rebuild(versions)
    return table.read()


def user_scd2_daily_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    merged_dumps: int = 3,
    only_dump: date | None = None,
) -> DataFrame:
    """Incrementally merge dumps into the stored SCD2 dimension, one at a time through the latest.

    A user who is missing from a dump starts a new version on reappearing. A new table is initialized by
    backfilling all but the last ``merged_dumps`` dumps. An existing table resumes from the earliest dump
    that is new, arrived late or has gained rows. If ``only_dump`` is set, only that dump is merged.
    """
    dumps = read_source(spark, source_dir, "user_snapshots")
    history = Warehouse(spark, warehouse_dir).snapshots(USER_HISTORY)
    row_counts = count_rows_per_period(dumps, "snapshot_date")
    dump_date = F.col("snapshot_date")

    def build_next_generation(previous_day: date | None, day: date) -> DataFrame:
        if previous_day is None:
            return scd2.scd2_backfill(
                dumps.filter(dump_date <= day),
                PROFILE_DIMENSION,
                scd2.GapPolicy.SPLIT_ON_MISSED_SNAPSHOT,
            )
        return scd2.scd2_increment(
            history.snapshot(previous_day),
            dumps.filter(dump_date == day),
            PROFILE_DIMENSION,
            previous_day,
        )

    if only_dump:
        merge_dump(history, dumps, list(row_counts), only_dump)
    elif row_counts:
        start_date = min(
            history.partitions() or sorted(row_counts)[-1 - merged_dumps :]
        )
        days = sorted(
            {*history.partitions(), *(day for day in row_counts if day >= start_date)}
        )
        replay_in_runs({history: build_next_generation}, days, row_counts)
    return history.snapshot(only_dump or history.latest_period())


def merge_dump(
    history: SnapshotTable, dumps: DataFrame, dump_dates: Sequence[date], day: date
) -> None:
    """Merge the dump for ``day``. Fails if the preceding dump has not been merged."""
    previous_day = max(
        (d for d in (*dump_dates, *history.partitions()) if d < day),
        default=day - ONE_DAY,
    )
    merge_generation(
        history,
        PROFILE_DIMENSION,
        dumps.filter(F.col("snapshot_date") == day),
        previous_day,
        day,
    )


def user_scd2_change_classes(
    spark: SparkSession, source_dir: str, dump_date: date = date(2024, 3, 10)
) -> DataFrame:
    """Preview the merge of one dump by classifying each earlier version and each new user by change type."""
    dumps = read_source(spark, source_dir, "user_snapshots")
    history = scd2.scd2_backfill(
        dumps.filter(F.col("snapshot_date") < dump_date), PROFILE_DIMENSION
    )
    dump = dumps.filter(F.col("snapshot_date") == dump_date)
    return scd2.classify_changes(history, dump, PROFILE_DIMENSION, dump_date - ONE_DAY)


def user_change_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag each daily row that differs from the user's previous one, and number the streaks."""
    return scd2.compute_change_streaks(
        read_source(spark, source_dir, "user_snapshots"), PROFILE_DIMENSION
    )


def scd2_daily_headcount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count users per country and day from the SCD2 history, so that missing dumps leave no gaps."""
    country_dimension = build_user_dimension("country")
    history = scd2.scd2_backfill(
        read_source(spark, source_dir, "user_snapshots"), country_dimension
    )
    counts = scd2.count_versions_per_period(history, country_dimension)
    return counts.withColumnsRenamed(
        {"snapshot_date": "as_of_date", "entity_count": "user_count"}
    )
