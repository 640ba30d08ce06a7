"""Enrich events, which contain only foreign keys, with dimension attributes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.numbers import sum_or_zero
from chronomart.operators.bitemporal import lookup_as_known
from chronomart.operators.calendar import filter_time_window
from chronomart.operators.ranges import within_range_of
from chronomart.operators.scd2 import scd2_lookup
from chronomart.operators.skew import HotKeys, lookup_join
from chronomart.plans.daily_facts import merge_facts
from chronomart.plans.facts.events import event_date, deduplicate_events
from chronomart.plans.users.bitemporal import user_scd2_bitemporal
from chronomart.plans.users.model import (
    PROFILE_DIMENSION,
    get_latest_attributes,
    build_open_ended_history,
)
from chronomart.sources.inputs import read_source
from chronomart.sources.tables import TableSpec
from chronomart.sources.warehouse import Warehouse

WIDE_EVENT_FACTS = TableSpec(
    "wide_event_facts",
    """event_id bigint, user_id bigint, event_type string, event_time timestamp_ntz,
    campaign_id bigint, amount_cents bigint, campaign_name string, channel string, category string,
    country string, phone_os string, received_at timestamp_ntz, event_date date""",
    partition_by="event_date",
)


def facts_denormalize(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Load events into daily partitions with campaign attributes and user attributes as of the event date.

    Pass both ``start`` and ``end`` to limit the run to events received in that window. Only partitions
    with new or changed facts are rewritten.
    """
    raw_events = read_source(spark, source_dir, "user_events").select("*", event_date())
    campaigns = read_source(spark, source_dir, "campaigns")
    snapshots = read_source(spark, source_dir, "user_snapshots")
    daily_profiles = snapshots.select(
        "user_id", F.col("snapshot_date").alias("event_date"), "country", "phone_os"
    ).distinct()
    if start or end:
        raw_events = filter_time_window(raw_events, "received_at", start, end)
        daily_profiles = daily_profiles.filter(
            within_range_of(raw_events, "event_date")
        )
    columns = (
        "user_id",
        "event_type",
        "event_time",
        "event_date",
        "campaign_id",
        "amount_cents",
    )
    facts = deduplicate_events(raw_events, *columns)
    for dimension, join_keys in (
        (daily_profiles, ["user_id", "event_date"]),
        (campaigns, ["campaign_id"]),
    ):
        facts = lookup_join(
            facts,
            dimension,
            join_keys,
            ["event_id"],
            hot=HotKeys(raw_events, join_keys),
        )
    table = Warehouse(spark, warehouse_dir).table(WIDE_EVENT_FACTS)
    merge_facts(table, facts, "event_id", ["received_at"], refresh=True)
    return table.read().drop("received_at", "event_date")


def facts_scd2_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each event to the SCD Type 2 user version that was valid on the event date."""
    events = read_source(spark, source_dir, "user_events")
    versions = build_open_ended_history(
        read_source(spark, source_dir, "user_snapshots")
    )
    facts = deduplicate_events(events, "user_id", event_date())
    enriched = scd2_lookup(
        facts,
        versions,
        PROFILE_DIMENSION,
        "event_date",
        ["event_id"],
        HotKeys(events, ["user_id"]),
    )
    return enriched.select(
        "event_id",
        "user_id",
        "event_date",
        F.col("start_date").alias("version_start"),
        *PROFILE_DIMENSION.tracked,
    )


def facts_bitemporal_lookup(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join each event to its user version, both as known at arrival time and as currently known.

    ``is_restated`` flags events whose attributes differ between the two, meaning a report run at arrival
    time would have shown different or missing values. The stored bitemporal history is updated first.
    """

    def version_columns(suffix: str) -> list[Column]:
        attributes = [
            F.col(name).alias(f"{name}_{suffix}") for name in PROFILE_DIMENSION.tracked
        ]
        return [F.col("start_date").alias(f"version_start_{suffix}"), *attributes]

    events = read_source(spark, source_dir, "user_events")
    facts = deduplicate_events(events, "user_id", event_date())
    hot_keys = HotKeys(events, ["user_id"])
    history = user_scd2_bitemporal(spark, source_dir, warehouse_dir)
    as_of_arrival = lookup_as_known(
        facts,
        history,
        PROFILE_DIMENSION,
        "event_date",
        "received_at",
        ["event_id"],
        hot_keys,
    )
    as_of_arrival = as_of_arrival.select(*facts.columns, *version_columns("then"))
    enriched = scd2_lookup(
        as_of_arrival,
        history.filter(F.col("known_to").isNull()),
        PROFILE_DIMENSION,
        "event_date",
        ["event_id"],
        hot_keys,
    )
    arrival_attributes = F.struct(
        *(F.col(f"{name}_then").alias(name) for name in PROFILE_DIMENSION.tracked)
    )
    return enriched.select(
        *as_of_arrival.columns,
        *version_columns("now"),
        (arrival_attributes != F.struct(*PROFILE_DIMENSION.tracked)).alias(
            "is_restated"
        ),
    )


def facts_latest_profile_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the events per week that an SCD Type 1 dimension would misattribute.

    Joining facts to each user's latest attributes changes historical results on every run. This measures
    that drift over the events that have a matching version in the SCD Type 2 dimension.
    """
    latest_profiles = get_latest_attributes(
        read_source(spark, source_dir, "user_snapshots"), *PROFILE_DIMENSION.tracked
    )
    event_count = F.col("count")

    def count_misattributed(name: str) -> Column:
        is_mismatch = ~F.col(name).eqNullSafe(F.col(f"latest.{name}"))
        return sum_or_zero(F.when(is_mismatch, event_count)).alias(f"wrong_{name}")

    return (
        facts_scd2_lookup(spark, source_dir)
        .filter(F.col("version_start").isNotNull())
        .groupBy(
            "user_id",
            F.trunc("event_date", "week").alias("week_start"),
            *PROFILE_DIMENSION.tracked,
        )
        .count()
        .join(
            latest_profiles.select(
                "user_id", F.struct(*PROFILE_DIMENSION.tracked).alias("latest")
            ),
            "user_id",
        )
        .groupBy("week_start")
        .agg(
            F.sum(event_count).alias("event_count"),
            *map(count_misattributed, PROFILE_DIMENSION.tracked),
        )
    )
