"""OLAP cubes over atomic events, and additivity checks for their dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.operators.cube import check_additivity, build_metric_cube
from chronomart.operators.skew import HotKeys, lookup_join
from chronomart.plans.facts.events import event_date, deduplicate_events
from chronomart.plans.users.model import get_latest_attributes
from chronomart.sources.inputs import read_source

ENGAGEMENT_DIMENSIONS = ("event_date", "event_type", "device", "channel")


def engagement_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a cube of event counts, distinct users and total amount by date, event type, device and channel."""
    raw_events = read_source(spark, source_dir, "user_events")
    channels = read_source(spark, source_dir, "campaigns").select(
        "campaign_id", "channel"
    )
    events = deduplicate_events(
        raw_events,
        event_date(),
        "event_type",
        "device",
        "campaign_id",
        "user_id",
        "amount_cents",
    )
    facts = lookup_join(
        events,
        channels,
        ["campaign_id"],
        ["event_id"],
        hot=HotKeys(raw_events, ["campaign_id"]),
    )
    measures = {"event_count": F.lit(1), "amount_cents": F.col("amount_cents")}
    return build_metric_cube(
        facts, ENGAGEMENT_DIMENSIONS, measures, distinct="user_id"
    ).select(
        "rolled_up",
        *ENGAGEMENT_DIMENSIONS,
        "event_count",
        F.col("distinct_count").alias("user_count"),
        "amount_cents",
    )


def dimension_additivity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check whether distinct user counts are additive across device, button shade, date and country."""
    raw_events = read_source(spark, source_dir, "user_events")
    events = deduplicate_events(
        raw_events,
        "user_id",
        "device",
        "button_shade",
        event_date(),
        where=F.col("user_id").isNotNull(),
    )
    countries = get_latest_attributes(
        read_source(spark, source_dir, "user_snapshots"), "country"
    )
    users = events.select("user_id").distinct().join(countries, "user_id", "left")
    return (
        check_additivity(events, "user_id", ["device", "button_shade", "event_date"])
        .unionByName(check_additivity(users, "user_id", ["country"]))
        .withColumnsRenamed(
            {
                "summed_entities": "summed_users",
                "total_entities": "total_users",
                "overlapping_entities": "overlapping_users",
            }
        )
    )
