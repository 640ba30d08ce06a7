"""Funnel and conversion analysis over event sequences."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.functions.times import time_bucket
from chronomart.operators.skew import HotKeys, lookup_join


def compute_funnel_depth(
    events_df: DataFrame,
    keys: Sequence[str],
    event_id_col: str,
    time_col: str,
    steps: Sequence[Column],
    max_gap: timedelta,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return first-step events with ``depth``, the number of steps in the longest path from each.

    A path has one event per step, all with the same ``keys``. Each event must be strictly later than
    the previous one and within ``max_gap`` of it. An event can belong to any number of paths.

    To avoid a pairwise join, events are assigned to time buckets of width ``max_gap`` and each step is
    aggregated to its earliest and latest time per entity and bucket. An event has a successor if the
    latest next-step event in its bucket is later, or the earliest in the next bucket is within the gap.
    ``hot_keys`` identifies skewed entity and bucket combinations; see :func:`find_hot_time_buckets`.
    """
    hot_keys = hot_keys or find_hot_time_buckets(events_df, keys, time_col, max_gap)
    bucketed_df = events_df.withColumn("_slot", time_bucket(F.col(time_col), max_gap))
    # Iterate backward from the last step, computing the depth of the longest path that starts at each event.
    depth_df = bucketed_df.filter(steps[-1]).withColumn("depth", F.lit(1))
    for max_depth, step in enumerate(reversed(steps[:-1]), start=1):
        depths = range(1, max_depth + 1)
        successors_df = _successor_times(depth_df, keys, time_col, depths)
        joined_df = lookup_join(
            bucketed_df.filter(step),
            successors_df,
            [*keys, "_slot"],
            [event_id_col],
            hot=hot_keys,
        )
        candidate_depths = [
            F.when(_has_successor(F.col(time_col), depth, max_gap), depth + 1)
            for depth in depths
        ]
        depth_df = joined_df.select(
            *bucketed_df.columns, F.greatest(F.lit(1), *candidate_depths).alias("depth")
        )
    return depth_df.drop("_slot")


def find_hot_time_buckets(
    events_df: DataFrame, keys: Sequence[str], time_col: str, width: timedelta
) -> HotKeys:
    """Find the entity and time bucket combinations that account for a large share of all events."""
    return HotKeys(
        events_df.withColumn("_slot", time_bucket(F.col(time_col), width)),
        [*keys, "_slot"],
    )


def join_subsequent_events(
    trigger_df: DataFrame,
    followup_df: DataFrame,
    keys: Sequence[str],
    trigger_id_col: str,
    trigger_time_col: str,
    followup_time_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Join each trigger event on ``keys`` to the follow-up events strictly after it and within ``max_gap``.

    The join key includes a time bucket, so a key that recurs over a long time range is spread across
    partitions and only events in the same or adjacent buckets are compared.
    """
    trigger_time = F.col(trigger_time_col)
    followup_time = F.col(followup_time_col)
    bucket = time_bucket(followup_time, max_gap)
    return lookup_join(
        trigger_df.withColumn("_slot", time_bucket(trigger_time, max_gap)),
        followup_df.withColumn("_slot", F.explode(F.array(bucket - 1, bucket))),
        [*keys, "_slot"],
        spread_by=[trigger_id_col],
        how="inner",
        condition=(followup_time > trigger_time)
        & (followup_time <= trigger_time + F.lit(max_gap)),
    ).drop("_slot")


def conversion_by_variant(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    variant_col: str,
    exposure: Column,
    goal: Column,
) -> DataFrame:
    """Count exposed and converted entities per variant and compute the conversion rate.

    An entity converts if it reaches the goal strictly after its first exposure to the variant.
    Entities exposed to multiple variants are counted once for each.
    """
    exposures_df = (
        events_df.filter(exposure & F.col(variant_col).isNotNull())
        .groupBy(*keys, variant_col)
        .agg(F.min(time_col).alias("_first_exposure"))
    )
    goals_df = (
        events_df.filter(goal).groupBy(*keys).agg(F.max(time_col).alias("_last_goal"))
    )
    return (
        exposures_df.join(goals_df, list(keys), "left")
        .groupBy(variant_col)
        .agg(
            F.count("*").alias("exposed"),
            F.count_if(F.col("_last_goal") > F.col("_first_exposure")).alias(
                "converted"
            ),
        )
        .withColumn("conversion_rate", F.col("converted") / F.col("exposed"))
    )


def _successor_times(
    events_df: DataFrame, keys: Sequence[str], time_col: str, depths: Sequence[int]
) -> DataFrame:
    """Return the latest time in each bucket and the earliest in the next, per entity and minimum depth."""
    event_time = F.col(time_col)
    bucket_offset = F.col("_slots_ahead")
    time_bounds = []
    for depth in depths:
        has_min_depth = F.col("depth") >= depth
        time_bounds.append(
            F.max(F.when(has_min_depth & (bucket_offset == 0), event_time)).alias(
                f"_latest_{depth}"
            )
        )
        time_bounds.append(
            F.min(F.when(has_min_depth & (bucket_offset == 1), event_time)).alias(
                f"_next_{depth}"
            )
        )
    return (
        events_df.withColumn("_slots_ahead", F.explode(F.lit([0, 1])))
        .groupBy(*keys, (F.col("_slot") - bucket_offset).alias("_slot"))
        .agg(*time_bounds)
    )


def _has_successor(event_time: Column, depth: int, max_gap: timedelta) -> Column:
    return (F.col(f"_latest_{depth}") > event_time) | (
        F.col(f"_next_{depth}") <= event_time + F.lit(max_gap)
    )
