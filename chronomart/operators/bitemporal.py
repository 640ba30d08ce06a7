"""Bitemporal SCD Type 2 histories, in which each version has a valid-time and a system-time interval.

The history as of a timestamp is built from the daily snapshots that had arrived by then. Gaps are bridged,
and versions that reach the latest of those snapshots stay open. ``known_from`` is inclusive, and
``known_to`` is exclusive or null.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chronomart.functions.comparison import null_safe_isin
from chronomart.functions.times import timestamp_ntz_literal
from chronomart.operators.scd2 import (
    Dimension,
    differs_from_previous,
    scd2_lookup,
    stretches,
)
from chronomart.operators.skew import HotKeys


def history_as_known_at(history: DataFrame, as_of: date | datetime) -> DataFrame:
    """Return the plain SCD2 history as it was known at system time ``as_of``."""
    return history.where(_is_known_at(timestamp_ntz_literal(as_of))).drop(
        "known_from", "known_to"
    )


def lookup_as_known(
    facts: DataFrame,
    history: DataFrame,
    dimension: Dimension,
    period_col: str,
    known_at_col: str,
    fact_keys: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Left-join each fact to the version valid for its ``period_col``, as known at its ``known_at_col``."""
    joined = scd2_lookup(
        facts,
        history,
        dimension,
        period_col,
        fact_keys,
        hot_keys,
        where=_is_known_at(F.col(known_at_col)),
    )
    return joined.drop("known_from", "known_to")


def revise_history(
    history: DataFrame,
    snapshots: DataFrame,
    dimension: Dimension,
    arrivals: Mapping[date, datetime],
    since: datetime,
) -> DataFrame:
    """Recompute ``history`` from system time ``since`` onwards, preserving what was known before then.

    ``arrivals`` maps each snapshot date to include to its arrival time. An entity is re-evaluated only at
    the timestamps that change one of its spans of unchanged values, not at every arrival.
    """
    cutoff = timestamp_ntz_literal(since)
    is_closed = F.coalesce(F.col("known_to") < cutoff, F.lit(False))
    truncated = history.where((F.col("known_from") < cutoff) & ~is_closed).withColumn(
        "known_to", cutoff
    )
    timestamps = sorted(
        {since, *(arrived_at for arrived_at in arrivals.values() if arrived_at > since)}
    )
    spans = stretches(
        snapshots.where(null_safe_isin(F.col(dimension.period), arrivals)), dimension
    )
    versions = _build_versions(
        _compute_known_spans(spans, dimension, arrivals, timestamps), dimension
    )
    return _merge_adjacent_versions(
        versions.unionByName(truncated), dimension
    ).unionByName(history.where(is_closed))


def _is_known_at(as_of: Column) -> Column:
    return (F.col("known_from") <= as_of) & _is_not_superseded_at(as_of)


def _is_not_superseded_at(as_of: Column) -> Column:
    return F.col("known_to").isNull() | (as_of < F.col("known_to"))


def _build_snapshot_calendar(
    spark: SparkSession,
    arrivals: Mapping[date, datetime],
    timestamps: Sequence[datetime],
) -> DataFrame:
    """For each snapshot date and timestamp, find the nearest known snapshots on or after and on or before that date."""
    rows = [{"day": day, "_forward": [], "_back": []} for day in arrivals]
    for as_of in timestamps:
        known_days = sorted(
            day for day, arrived_at in arrivals.items() if arrived_at <= as_of
        )
        for row in rows:
            left = bisect_left(known_days, row["day"])
            right = bisect_right(known_days, row["day"])
            last_known_day = known_days[right - 1] if right else None
            row["_forward"].append(known_days[left] if left < len(known_days) else None)
            row["_back"].append(
                {
                    "day": last_known_day,
                    "is_newest": right == len(known_days),
                    "moment": as_of,
                }
            )
    lookback_type = pa.struct(
        {"day": pa.date32(), "is_newest": pa.bool_(), "moment": pa.timestamp("us")}
    )
    arrow_schema = pa.schema(
        {
            "day": pa.date32(),
            "_forward": pa.list_(pa.date32()),
            "_back": pa.list_(lookback_type),
        }
    )
    schema = from_arrow_schema(arrow_schema, prefer_timestamp_ntz=True)
    return spark.createDataFrame(pa.Table.from_pylist(rows, arrow_schema), schema)


def _compute_known_spans(
    spans: DataFrame,
    dimension: Dimension,
    arrivals: Mapping[date, datetime],
    timestamps: Sequence[datetime],
) -> DataFrame:
    """Return each span's first and last known day, with the system-time interval in which those bounds applied."""
    start, end = dimension.start, dimension.end
    # Safe to broadcast: its size depends on the number of snapshots, not the number of entities.
    calendar = F.broadcast(
        _build_snapshot_calendar(spans.sparkSession, arrivals, timestamps)
    )

    def build_state(first: Column, last: Column) -> Column:
        bounds = F.struct(
            first.alias(start), F.when(~last["is_newest"], last["day"]).alias(end)
        )
        return F.struct(
            F.when(first <= last["day"], bounds).alias("part"),
            last["moment"].alias("moment"),
        )

    def has_changed(state: Column, index: Column) -> Column:
        return ~state["part"].eqNullSafe(F.get("_states", index - 1)["part"])

    # Wrap the changes in a generator so Spark evaluates them once instead of inlining them at every reference.
    changes = F.explode(F.array(F.filter("_states", has_changed))).alias("_changes")
    return (
        spans.join(calendar.select(F.col("day").alias(start), "_forward"), start)
        .join(calendar.select(F.col("day").alias(end), "_back"), end)
        .withColumn("_states", F.zip_with("_forward", "_back", build_state))
        .select(*dimension.keys, *dimension.tracked, changes)
        .select("*", F.posexplode("_changes").alias("_at", "_change"))
        .select(
            *dimension.keys,
            *dimension.tracked,
            "_change.part.*",
            F.col("_change.moment").alias("known_from"),
            F.get("_changes", F.col("_at") + 1)["moment"].alias("known_to"),
        )
    )


def _build_versions(known_spans: DataFrame, dimension: Dimension) -> DataFrame:
    """Build each entity's versions for every system-time interval between consecutive changes to its spans."""
    keys = dimension.keys
    tracked = dimension.tracked
    start = dimension.start
    end = dimension.end
    change_times = F.sort_array(
        F.collect_set("known_from").over(Window.partitionBy(*keys))
    )
    times_in_range = F.filter(
        "_changes", lambda ts: (ts >= F.col("known_from")) & _is_not_superseded_at(ts)
    )
    window = Window.partitionBy(*keys, "known_from").orderBy(start)
    return (
        known_spans.withColumn("_changes", change_times)
        .withColumn("known_from", F.explode(times_in_range))
        .withColumn(
            "known_to",
            F.get(
                "_changes",
                F.array_position("_changes", F.col("known_from")).cast("int"),
            ),
        )
        .withColumn("_opens", differs_from_previous(tracked, window))
        .withColumn("_version", F.count_if("_opens").over(window))
        .groupBy(*keys, *tracked, "known_from", "known_to", "_version")
        .agg(F.min(start).alias(start), F.max_by(end, start).alias(end))
        .drop("_version")
    )


def _merge_adjacent_versions(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Merge rows of the same version whose system-time intervals are contiguous."""
    version_cols = [*dimension.keys, *dimension.tracked, dimension.start, dimension.end]
    window = Window.partitionBy(*version_cols).orderBy("known_from")
    return (
        versions.withColumn(
            "_after_gap", F.lag("known_to").over(window) != F.col("known_from")
        )
        .withColumn("_span", F.count_if("_after_gap").over(window))
        .groupBy(*version_cols, "_span")
        .agg(
            F.min("known_from").alias("known_from"),
            F.max_by("known_to", "known_from").alias("known_to"),
        )
        .drop("_span")
    )
