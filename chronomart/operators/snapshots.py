"""Operators on a series of full snapshots: SCD types 0, 1 and 3, change data capture and change rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.numbers import sum_or_zero
from chronomart.operators.calendar import Period, with_adjacent_periods
from chronomart.operators.dedup import distinct_by_entity, last_per_key
from chronomart.operators.scd2 import (
    Dimension,
    differs_from_previous,
    scd2_backfill,
    stretches,
)


def get_latest_snapshot(
    snapshots: DataFrame, period_col: str, as_of: Period
) -> DataFrame:
    """Return the latest snapshot at or before ``as_of``. The upper bound makes reruns reproducible."""
    period = F.col(period_col)
    latest_period = snapshots.filter(period <= as_of).select(F.max(period)).scalar()
    return snapshots.filter(period == latest_period)


def scd0(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Build an SCD type 0 table that retains each entity's original values, including nulls.

    Adds ``first_period``, and ``differs_later`` to flag entities with different values in a later row.
    """
    values = F.struct(*dimension.tracked)
    return (
        snapshots.groupBy(*dimension.keys)
        .agg(
            F.min(dimension.period).alias("first_period"),
            F.min_by(values, dimension.period).alias("_first"),
            (F.min(values) != F.max(values)).alias("differs_later"),
        )
        .select(*dimension.keys, "first_period", "_first.*", "differs_later")
    )


def scd1(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Build an SCD type 1 table of each entity's latest values and their period. Nulls overwrite older values."""
    projected = snapshots.select(*dimension.keys, dimension.period, *dimension.tracked)
    return last_per_key(projected, dimension.keys, [dimension.period])


def scd3(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Build an SCD type 3 table with ``original_<column>`` and ``current_<column>`` for each tracked column.

    Adds ``first_period``, and ``last_change``, which is null if the values never changed.
    """
    start = dimension.start
    tracked = dimension.tracked
    return (
        scd2_backfill(snapshots, dimension)
        .groupBy(*dimension.keys)
        .agg(
            F.min(start).alias("first_period"),
            *(F.min_by(name, start).alias(f"original_{name}") for name in tracked),
            *(F.max_by(name, start).alias(f"current_{name}") for name in tracked),
            F.nullif(F.max(start), F.min(start)).alias("last_change"),
        )
    )


def change_feed(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Derive the ``insert``, ``update`` and ``delete`` operations between consecutive snapshots.

    A delete has the period of the first snapshot that lacks the entity and carries its last values.
    One window per entity replaces a full outer join of every snapshot with the previous one.
    """
    window = dimension.in_order()
    start = dimension.start
    end = dimension.end
    previous_period = F.col("_period_before")
    next_period = F.col("_period_after")
    in_previous_snapshot = F.coalesce(
        F.lag(end).over(window) == previous_period, F.lit(False)
    )
    upsert_op = F.when(~in_previous_snapshot, "insert").when(
        differs_from_previous(dimension.tracked, window), "update"
    )
    delete_op = F.when(~F.lead(start).over(window).eqNullSafe(next_period), "delete")

    def build_change(period: Column, operation_col: str) -> Column:
        return F.struct(
            period.alias("change_period"), F.col(operation_col).alias("operation")
        )

    return (
        with_adjacent_periods(
            stretches(snapshots, dimension),
            start,
            end,
            snapshots.select(dimension.period),
        )
        .withColumns({"_arrival": upsert_op, "_departure": delete_op})
        .filter(F.coalesce("_arrival", "_departure").isNotNull())
        .select(
            *dimension.keys,
            F.inline(
                F.array(
                    build_change(F.col(start), "_arrival"),
                    build_change(next_period, "_departure"),
                )
            ),
            *dimension.tracked,
        )
        .filter(F.col("operation").isNotNull())
    )


def apply_changes(changes: DataFrame, dimension: Dimension, as_of: Period) -> DataFrame:
    """Replay a :func:`change_feed` up to ``as_of`` and return the state, with each row's ``change_period``."""
    latest = last_per_key(
        changes.filter(F.col("change_period") <= as_of),
        dimension.keys,
        ["change_period"],
    )
    return latest.filter(F.col("operation") != "delete").drop("operation")


def compute_change_rates(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Compute how often each tracked column changes and its average number of snapshot rows per version."""
    keys, tracked = dimension.keys, dimension.tracked
    window = Window.partitionBy(*keys).orderBy(dimension.period)
    change_flags = distinct_by_entity(
        snapshots.select(*keys, dimension.period, *tracked), keys
    ).select(
        *keys, *(differs_from_previous([name], window).alias(name) for name in tracked)
    )
    entity_counts = change_flags.groupBy(*keys).agg(
        F.count("*").alias("_rows"), *(F.count_if(name).alias(name) for name in tracked)
    )
    change_count = F.col("_changes")
    return (
        entity_counts.unpivot("_rows", list(tracked), "attribute", "_changes")
        .groupBy("attribute")
        .agg(
            sum_or_zero("_rows").alias("snapshot_rows"),
            sum_or_zero(change_count).alias("change_count"),
            F.count_if(change_count > 0).alias("changed_entities"),
            sum_or_zero(change_count + 1).alias("version_count"),
        )
        .withColumn("rows_per_version", F.col("snapshot_rows") / F.col("version_count"))
    )
