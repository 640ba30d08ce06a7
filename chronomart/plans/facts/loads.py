"""Idempotent loads of events into daily partitions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.numbers import sum_or_zero
from chronomart.functions.times import ONE_DAY, date_range, timestamp_ntz_literal
from chronomart.plans.facts.events import event_date, events_between, deduplicate_events
from chronomart.sources.inputs import SOURCE_SCHEMAS, read_source
from chronomart.sources.tables import Table, TableSpec
from chronomart.sources.warehouse import Warehouse

EVENT_FACTS = TableSpec(
    "event_facts",
    f"{SOURCE_SCHEMAS['user_events']}, event_date date",
    partition_by="event_date",
)


def facts_partition_overwrite(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    start: date = date(2024, 2, 12),
    end: date = date(2024, 3, 11),
    first_load_before: date = date(2024, 2, 15),
    runs: int = 2,
) -> DataFrame:
    """Overwrite the fact table's daily partitions in ``[start, end)`` and return daily totals.

    A new table is initialized with all events received before ``first_load_before``. The overwrite is
    repeated ``runs`` times to simulate scheduler retries, and creates no duplicates.
    """
    events = read_source(spark, source_dir, "user_events")
    fact_table = Warehouse(spark, warehouse_dir).table(EVENT_FACTS)
    if not fact_table.is_built():
        initial_events = events.filter(
            F.col("received_at") < timestamp_ntz_literal(first_load_before)
        )
        fact_table.rebuild(
            deduplicate_events(
                initial_events,
                *_fact_columns(events),
                where=F.col("event_time").isNotNull(),
            )
        )
    for _ in range(runs):
        reload_days(fact_table, events, start, end)
    return (
        fact_table.read()
        .groupBy("event_date")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("user_id").alias("user_count"),
            sum_or_zero("amount_cents").alias("amount_cents"),
        )
    )


def reload_days(fact_table: Table, events: DataFrame, start: date, end: date) -> None:
    """Overwrite the daily partitions in ``[start, end)``, clearing any that have no events."""
    events_in_range = events_between(events, start, end, *_fact_columns(events))
    fact_table.replace_partitions(date_range(start, end - ONE_DAY), events_in_range)


def _fact_columns(events: DataFrame) -> list[str | Column]:
    return [*events.drop("event_id", "received_at").columns, event_date()]
