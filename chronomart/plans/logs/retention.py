"""Apply a retention policy to raw logs while preserving the facts derived from them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.comparison import null_safe_isin
from chronomart.operators.calendar import filter_time_window, count_rows_per_period
from chronomart.plans.logs.loads import ACTION_FACTS, FACT_COLUMNS, load_lines
from chronomart.sources.inputs import SOURCE_SCHEMAS, read_source
from chronomart.sources.tables import TableSpec
from chronomart.sources.warehouse import Warehouse

ONE_WEEK = timedelta(weeks=1)

RETAINED_LOGS = TableSpec(
    "retained_logs",
    f"{SOURCE_SCHEMAS['raw_logs']}, week_start date",
    partition_by="week_start",
)


def facts_outlive_logs(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    retained_weeks: int = 2,
) -> DataFrame:
    """Load logs in weekly batches, expire old partitions, and flag facts whose source line has expired.

    Each week (Monday to Sunday, by arrival time) is staged in the warehouse and merged into the fact
    table from there. Staged partitions more than ``retained_weeks`` older than that week are then
    truncated. A week is reloaded only if its line count has increased.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    retained_logs = warehouse.snapshots(RETAINED_LOGS)
    logs = read_source(spark, source_dir, "raw_logs")
    for week, line_count in sorted(
        count_rows_per_period(
            logs, F.trunc(F.col("rcv_ts").cast("date"), "week")
        ).items()
    ):
        if line_count > retained_logs.note(week).get("lines", 0):
            retained_logs.store(
                week, filter_time_window(logs, "rcv_ts", week, week + ONE_WEEK)
            )
            load_lines(warehouse, retained_logs.snapshot(week))
            retained_logs.write_note(week, {"lines": line_count})
        for stored_week in retained_logs.partitions():
            if (
                week - stored_week > retained_weeks * ONE_WEEK
                and not retained_logs.note(stored_week).get("expired")
            ):
                retained_logs.store(
                    stored_week,
                    retained_logs.read_partitions([]),
                    retained_logs.note(stored_week) | {"expired": True},
                )
    expired_weeks = [
        week
        for week in retained_logs.partitions()
        if retained_logs.note(week).get("expired")
    ]
    is_expired = null_safe_isin(
        F.trunc(F.col("received_at").cast("date"), "week"), expired_weeks
    )
    return (
        warehouse.table(ACTION_FACTS)
        .read()
        .select(*FACT_COLUMNS, is_expired.alias("log_expired"))
    )
