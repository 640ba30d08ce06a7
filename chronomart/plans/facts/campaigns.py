"""Performance metrics for notification campaigns."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.numbers import sum_or_zero
from chronomart.operators.funnel import (
    conversion_by_variant,
    compute_funnel_depth,
    find_hot_time_buckets,
)
from chronomart.plans.facts.events import (
    events_between,
    deduplicate_events,
    is_attributable,
    is_event_type,
)
from chronomart.sources.inputs import read_source

FUNNEL_STEPS = ("sent", "click", "purchase")


def bounded_window_metrics(
    spark: SparkSession,
    source_dir: str,
    start: date = date(2024, 2, 1),
    end: date = date(2024, 3, 1),
) -> DataFrame:
    """Aggregate notifications, clicks, purchases and revenue per campaign over ``[start, end)``.

    Raises an error if either bound is missing.
    """
    events = read_source(spark, source_dir, "user_events")
    return (
        events_between(events, start, end, "campaign_id", "event_type", "amount_cents")
        .groupBy("campaign_id")
        .agg(
            *(
                F.count_if(is_event_type(step)).alias(f"{step}_count")
                for step in FUNNEL_STEPS
            ),
            sum_or_zero(F.when(is_event_type("purchase"), F.col("amount_cents"))).alias(
                "revenue_cents"
            ),
        )
    )


def notification_funnel(
    spark: SparkSession, source_dir: str, max_gap_seconds: int = 300
) -> DataFrame:
    """Compute the sent, click and purchase funnel for each campaign.

    Steps are matched only by user and event time, within ``max_gap_seconds``.
    """
    raw_events = read_source(spark, source_dir, "user_events")
    max_gap = timedelta(seconds=max_gap_seconds)
    is_funnel_event = is_attributable() & is_event_type(*FUNNEL_STEPS)
    events = deduplicate_events(
        raw_events,
        "user_id",
        "event_time",
        "event_type",
        "campaign_id",
        where=is_funnel_event,
    )
    hot_buckets = find_hot_time_buckets(
        raw_events.filter(is_funnel_event), ["user_id"], "event_time", max_gap
    )
    step_conditions = [is_event_type(step) for step in FUNNEL_STEPS]
    return (
        compute_funnel_depth(
            events,
            ["user_id"],
            "event_id",
            "event_time",
            step_conditions,
            max_gap,
            hot_buckets,
        )
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("sent_count"),
            F.count_if(F.col("depth") >= 2).alias("clicked_count"),
            F.count_if(F.col("depth") >= 3).alias("converted_count"),
        )
    )


def conversion_by_shade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the user-level click-to-purchase conversion rate for each button shade."""
    events = deduplicate_events(
        read_source(spark, source_dir, "user_events"),
        "user_id",
        "event_time",
        "event_type",
        "button_shade",
        where=is_attributable() & is_event_type("click", "purchase"),
    )
    conversion_rates = conversion_by_variant(
        events,
        ["user_id"],
        "event_time",
        "button_shade",
        exposure=is_event_type("click"),
        goal=is_event_type("purchase"),
    )
    return conversion_rates.withColumnsRenamed(
        {"exposed": "exposed_users", "converted": "converted_users"}
    )
