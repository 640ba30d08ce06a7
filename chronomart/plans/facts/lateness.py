"""Handle late-arriving events, received after their daily metrics were published."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.comparison import null_safe_isin
from chronomart.functions.times import seconds_between
from chronomart.operators.calendar import collect_distinct_periods
from chronomart.operators.quality import diff_tables
from chronomart.operators.sketches import approx_percentiles
from chronomart.plans.facts.events import event_date, events_between, deduplicate_events
from chronomart.scratch import materialize
from chronomart.sources.inputs import read_source
from chronomart.sources.tables import TableSpec
from chronomart.sources.warehouse import Warehouse

DELAY_PERCENTILES = (50, 90, 95, 99)

DAILY_METRICS = TableSpec(
    "daily_event_metrics",
    "event_date date, event_type string, events bigint, users bigint",
    partition_by="event_date",
    small_partitions=True,
)


def late_facts_restatement(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    grace_hours: int = 2,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Restate the stored daily metrics to include late events, and return the before and after values.

    Metrics are published ``grace_hours`` after the day ends, using the events received by then. Missing
    partitions are first written with those values. Then only stale partitions are overwritten: those
    with late events, and those that an earlier run wrote before the day was complete.
    Pass both ``start`` and ``end`` to limit the run to a date range.
    """
    raw_events = read_source(spark, source_dir, "user_events")
    columns = (event_date(), "event_type", "user_id")
    if start or end:
        events = events_between(raw_events, start, end, *columns)
    else:
        events = deduplicate_events(
            raw_events, *columns, where=F.col("event_time").isNotNull()
        )
    counts = materialize(
        _aggregate_daily_counts(events, timedelta(days=1, hours=grace_hours)),
        "daily-counts",
    )
    metrics_table = Warehouse(spark, warehouse_dir).table(DAILY_METRICS)

    def select_metrics(prefix: str, dates: Collection[date]) -> DataFrame:
        renamed = counts.withColumnsRenamed(
            {f"{prefix}_events": "events", f"{prefix}_users": "users"}
        )
        return renamed.filter(
            null_safe_isin(F.col("event_date"), dates) & (F.col("events") > 0)
        ).select(metrics_table.schema.names)

    event_dates = collect_distinct_periods(counts, "event_date")
    unpublished_dates = set(event_dates) - set(metrics_table.partitions())
    metrics_table.replace_partitions(
        unpublished_dates, select_metrics("published", unpublished_dates)
    )
    stale_dates = collect_distinct_periods(
        diff_tables(
            metrics_table.read_partitions(event_dates),
            select_metrics("restated", event_dates),
        ),
        "event_date",
    )
    metrics_table.replace_partitions(
        stale_dates, select_metrics("restated", stale_dates)
    )
    return counts.filter(F.col("restated_events") > F.col("published_events"))


def approx_arrival_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles per device, to help choose the grace period for a daily load."""
    raw_events = read_source(spark, source_dir, "user_events").filter(
        F.col("event_time").isNotNull()
    )
    delay = seconds_between(F.col("event_time"), F.col("received_at"))
    return approx_percentiles(
        raw_events.fillna("unknown", "device"), ["device"], delay, DELAY_PERCENTILES
    ).select(
        "device", "percentile", "row_count", F.col("estimate").alias("delay_seconds")
    )


def _aggregate_daily_counts(events: DataFrame, cutoff_offset: timedelta) -> DataFrame:
    """Count events and users per date and event type, both as published and including late events."""
    is_on_time = F.col("received_at") < F.col("event_date").cast(
        "timestamp_ntz"
    ) + F.lit(cutoff_offset)
    return (
        events.groupBy("event_date", "event_type", "user_id")
        .agg(F.count_if(is_on_time).alias("punctual"), F.count("*").alias("all"))
        .groupBy("event_date", "event_type")
        .agg(
            F.sum("punctual").alias("published_events"),
            F.sum("all").alias("restated_events"),
            F.count(F.when(F.col("punctual") > 0, F.col("user_id"))).alias(
                "published_users"
            ),
            F.count("user_id").alias("restated_users"),
        )
    )
