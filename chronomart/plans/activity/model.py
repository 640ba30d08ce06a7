"""Shared definition of an active user."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.arrays import sorted_distinct
from chronomart.functions.times import ONE_DAY, timestamp_ntz_literal
from chronomart.sources.inputs import read_source

# User-initiated events only; receiving a notification does not count as activity.
ACTIVE_EVENT_TYPES = ("login", "click", "purchase")

# Default reporting date range.
FIRST_DATE = date(2024, 1, 1)
LAST_DATE = date(2024, 3, 10)


def filter_active_events(events: DataFrame) -> DataFrame:
    """Keep user-initiated events with a non-null user ID and event time, and add ``activity_date``."""
    is_active = F.col("event_type").isin(*ACTIVE_EVENT_TYPES)
    has_user_and_time = F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    return events.filter(is_active & has_user_and_time).withColumn(
        "activity_date", F.col("event_time").cast("date")
    )


def activity_histories(
    spark: SparkSession, source_dir: str, last_date: date
) -> DataFrame:
    """Return each user's distinct ``dates_active`` through ``last_date``, in ascending order.

    The array holds at most one element per day and dates are deduplicated before the shuffle, so a hot
    key, such as a shared account with a third of all events, costs no more than any daily active user.
    """
    events = read_source(spark, source_dir, "user_events")
    return (
        filter_active_events(
            events.filter(
                F.col("event_time") < timestamp_ntz_literal(last_date + ONE_DAY)
            )
        )
        .groupBy("user_id")
        .agg(sorted_distinct("activity_date").alias("dates_active"))
    )
