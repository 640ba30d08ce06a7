"""Daily loads gated on input completeness."""

from __future__ import annotations

from collections import Counter
from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.comparison import null_safe_isin
from chronomart.functions.numbers import sum_or_zero
from chronomart.functions.times import ONE_DAY, date_range
from chronomart.operators.calendar import (
    filter_time_window,
    period_series,
    count_rows_per_period,
)
from chronomart.plans.facts.events import event_date
from chronomart.plans.quality.source_checks import partition_readiness
from chronomart.plans.replay import replay_in_runs
from chronomart.sources.inputs import read_source
from chronomart.sources.snapshot_tables import SnapshotTable
from chronomart.sources.tables import TableSpec
from chronomart.sources.warehouse import Warehouse

# Partition statuses that block a date from loading, in order of precedence.
BLOCKING_STATUSES = ("missing", "underfilled")

_COLUMNS = "user_id bigint, events bigint, run_date date"
DAILY_USER_EVENTS = TableSpec("daily_user_events", _COLUMNS, partition_by="run_date")
CUMULATIVE_USER_EVENTS = TableSpec(
    "cumulative_user_events", _COLUMNS, partition_by="run_date"
)


def daily_loads_gated(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_date: date = date(2024, 1, 1),
    last_date: date = date(2024, 3, 11),
    min_share: float = 0.5,
) -> DataFrame:
    """Load each user's daily and cumulative event counts for the dates whose inputs are complete.

    A date is skipped if its dump or event partition is missing or underfilled, which also blocks the
    cumulative load from that date on. Returns the status of each load and date. Reruns load only the
    dates that have become ready or have gained rows.
    """
    readiness = partition_readiness(
        spark, source_dir, first_date, last_date, min_share
    ).collect()
    skipped_dates = {
        reason: {row.partition_date for row in readiness if row.status == reason}
        for reason in BLOCKING_STATUSES
    }
    ready_dates = {row.partition_date for row in readiness if row.may_run}
    contiguous_dates = list(
        takewhile(ready_dates.__contains__, date_range(first_date, last_date))
    )

    run_date = F.col("run_date")
    dumps = read_source(spark, source_dir, "user_snapshots").select(
        "user_id", F.col("snapshot_date").alias("run_date")
    )
    raw_events = read_source(spark, source_dir, "user_events")
    events = filter_time_window(
        raw_events, "event_time", first_date, last_date + ONE_DAY
    )
    row_counts = Counter(
        count_rows_per_period(dumps.filter(run_date >= first_date), run_date)
    )
    row_counts.update(count_rows_per_period(events, event_date()))
    daily, cumulative = map(
        Warehouse(spark, warehouse_dir).snapshots,
        (DAILY_USER_EVENTS, CUMULATIVE_USER_EVENTS),
    )

    def build_cumulative_totals(previous_day: date | None, day: date) -> DataFrame:
        combined = cumulative.snapshot(previous_day).unionByName(daily.snapshot(day))
        return combined.groupBy("user_id").agg(F.sum("events").alias("events"))

    if pending_dates := [
        day for day in ready_dates if daily.note(day) != {"rows": row_counts[day]}
    ]:
        daily.replace_partitions(
            pending_dates, _daily_counts(dumps, events, pending_dates)
        )
        for day in pending_dates:
            daily.write_note(day, {"rows": row_counts[day]})
    replay_in_runs({cumulative: build_cumulative_totals}, contiguous_dates, row_counts)

    def build_report(
        load_name: str, table: SnapshotTable, loaded_dates: list[date]
    ) -> DataFrame:
        status_cases = [
            F.when(null_safe_isin(run_date, days), label)
            for label, days in {**skipped_dates, "loaded": loaded_dates}.items()
        ]
        stored_by_date = table.snapshots(loaded_dates).groupBy("run_date")
        counts = stored_by_date.agg(
            F.count("*").alias("stored_rows"),
            sum_or_zero("events").alias("stored_events"),
        )
        dates = (
            period_series(spark, first_date, last_date, "run_date")
            .join(counts, "run_date", "left")
            .fillna(0)
        )
        status = F.coalesce(*status_cases, F.lit("blocked")).alias("status")
        return dates.select(
            F.lit(load_name).alias("load_name"),
            "run_date",
            status,
            "stored_rows",
            "stored_events",
        )

    return build_report("daily", daily, sorted(ready_dates)).unionByName(
        build_report("cumulative", cumulative, contiguous_dates)
    )


def _daily_counts(dumps: DataFrame, events: DataFrame, days: list[date]) -> DataFrame:
    counts = (
        filter_time_window(events, "event_time", min(days), max(days) + ONE_DAY)
        .groupBy("user_id", event_date().alias("run_date"))
        .agg(F.count_distinct("event_id").alias("events"))
    )
    users = dumps.filter(null_safe_isin(F.col("run_date"), days)).distinct()
    return users.join(counts, ["user_id", "run_date"], "left").fillna(0, "events")
