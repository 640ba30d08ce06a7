"""Reduced facts: one row per user and month, with daily metrics stored in arrays.

The table is much smaller than the raw events or a table at user-day grain, but still supports daily
queries. Joining it to a dimension shuffles only one row per user and month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.numbers import sum_or_zero
from chronomart.functions.times import ONE_DAY, date_range
from chronomart.plans.facts.events import event_date, events_between, is_event_type
from chronomart.sources.inputs import read_source
from chronomart.sources.tables import Table, TableSpec
from chronomart.sources.warehouse import Warehouse

DAILY_ARRAYS = ("daily_events", "daily_revenue_cents")

USER_MONTHS = TableSpec(
    "user_month_metrics",
    "user_id bigint, month_start date, daily_events array<bigint>, daily_revenue_cents array<bigint>",
    partition_by="month_start",
)


def user_monthly_metric_arrays(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    start: date = date(2024, 1, 1),
    end: date = date(2024, 3, 11),
) -> DataFrame:
    """Load each user's daily event counts and revenue into monthly arrays, and return the full table.

    Overwrites the dates in ``[start, end)``, so it supports both daily loads and backfills.
    Each array has one element per day of the month, which is 0 until that day is loaded.
    """
    table = Warehouse(spark, warehouse_dir).table(USER_MONTHS)
    load_days(table, read_source(spark, source_dir, "user_events"), start, end)
    return table.read()


def load_days(table: Table, events: DataFrame, start: date, end: date) -> None:
    """Overwrite the array elements for dates in ``[start, end)``, leaving the others unchanged."""
    month_start = F.col("month_start")
    new_metrics = (
        events_between(
            events, start, end, "user_id", event_date(), "event_type", "amount_cents"
        )
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "event_date")
        .agg(
            F.count("*").alias("daily_events"),
            sum_or_zero(F.when(is_event_type("purchase"), F.col("amount_cents"))).alias(
                "daily_revenue_cents"
            ),
        )
        .groupBy("user_id", F.trunc("event_date", "month").alias("month_start"))
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("event_date", F.struct(*DAILY_ARRAYS)))
            ).alias("fresh")
        )
    )

    def merge_metric_array(name: str) -> Column:
        def get_daily_value(day: Column, index: Column) -> Column:
            is_in_range = (day >= start) & (day < end)
            return F.coalesce(
                F.when(is_in_range, F.col("fresh")[day][name]).otherwise(
                    F.get(name, index)
                ),
                F.lit(0),
            )

        return F.transform(
            F.sequence(month_start, F.last_day(month_start)), get_daily_value
        ).alias(name)

    affected_months = {day.replace(day=1) for day in date_range(start, end - ONE_DAY)}
    merged = (
        table.read_partitions(affected_months)
        .join(new_metrics, ["user_id", "month_start"], "full")
        .select("user_id", month_start, *map(merge_metric_array, DAILY_ARRAYS))
    )
    table.replace_partitions(
        affected_months, merged.filter(F.array_max("daily_events") > 0)
    )
