"""Cumulative tables: one row per entity and period, with the entity's history to date in an array.

Historical queries for an entity read a single row of one snapshot and need no shuffle. The three
builders take the same per-period *entries* and produce consistent results:

* :func:`build_next_snapshot` builds a snapshot incrementally from the previous one,
* :func:`build_snapshot_at` builds a single snapshot directly from the source,
* :func:`backfill` builds all snapshots at once, without iterating over periods.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.arrays import first_element, last_element
from chronomart.functions.numbers import safe_divide
from chronomart.operators.calendar import Period, periods_between
from chronomart.operators.skew import shuffle_partitions

# Target number of source rows per task. Over about 30 periods, their snapshots grow to a few hundred MB.
SOURCE_ROWS_PER_TASK = 150_000


@dataclass(frozen=True)
class CumulativeTableSpec:
    """Column specification for a cumulative table.

    Input entries have the columns named here, with one row per entity and period in which the entity
    was active. Snapshots have the same columns plus ``is_active``.

    Attributes:
        keys: Non-null columns that identify an entity.
        period: Integer or date column that increases by one each period.
        history: Array column. Entries hold one period's elements; snapshots hold all elements to date.
        attributes: Columns that take the latest non-null value.
        totals: Non-null numeric columns that are summed across periods.
    """

    keys: Sequence[str]
    period: str
    history: str
    attributes: Sequence[str] = ()
    totals: Sequence[str] = ()


class AttributePolicy(Enum):
    """Strategy for resolving attribute values in backfilled snapshots."""

    LATEST = "the newest non-null value so far, as loading period by period gives"
    GREATEST = (
        "the greatest value over all of the entity's entries, later ones included"
    )


def build_next_snapshot(
    previous_df: DataFrame, entries_df: DataFrame, spec: CumulativeTableSpec
) -> DataFrame:
    """Build the next snapshot by merging one period's entries into ``previous_df``.

    Entities without an entry are carried forward. Pass an empty ``previous_df`` for the initial load.
    """

    def build_merge_expr(name: str, matched_expr: str) -> str:
        return f"coalesce({matched_expr}, old.{name}, new.{name}) AS {name}"

    history_col = spec.history
    period_col = spec.period
    return (
        previous_df.alias("old")
        .join(entries_df.alias("new"), list(spec.keys), "full")
        .selectExpr(
            *spec.keys,
            *(
                f"coalesce(new.{name}, old.{name}) AS {name}"
                for name in spec.attributes
            ),
            *(
                build_merge_expr(name, f"old.{name} + new.{name}")
                for name in spec.totals
            ),
            build_merge_expr(
                history_col, f"concat(old.{history_col}, new.{history_col})"
            ),
            f"coalesce(new.{period_col}, old.{period_col} + 1) AS {period_col}",
            f"new.{period_col} IS NOT NULL AS is_active",
        )
    )


def build_snapshot_at(
    entries_df: DataFrame, spec: CumulativeTableSpec, period: Period
) -> DataFrame:
    """Build the snapshot for ``period`` in a single aggregation over all entries up to and including it."""
    return _gathered(
        entries_df.filter(F.col(spec.period) <= period).withColumn(
            "_snapshot", F.lit(period)
        ),
        spec,
    )


def distributed_backfill(
    entries_df: DataFrame, spec: CumulativeTableSpec, last: Period | Column
) -> DataFrame:
    """Produce the same result as :func:`backfill`, distributing each entity's snapshots across tasks.

    Each entry is shuffled once per snapshot that contains it, so use this only for the few entities
    whose histories are too long for a single task to write all of their snapshots.
    """
    periods = periods_between(F.col(spec.period), F.col("_last"))
    return _gathered(
        entries_df.withColumn("_last", F.lit(last)).withColumn(
            "_snapshot", F.explode(periods)
        ),
        spec,
    )


def repartition_by_source_size(
    entries_df: DataFrame, keys: Sequence[str], source_rows: int
) -> DataFrame:
    """Repartition ``entries_df`` by entity, scaling the partition count with ``source_rows``.

    Spark sizes tasks by shuffle read bytes, which does not account for each entry being copied into
    every later snapshot. Inputs small enough for the existing parallelism are returned unshuffled.
    """
    spark = entries_df.sparkSession
    num_tasks = math.ceil(source_rows / SOURCE_ROWS_PER_TASK)
    default_partitions = shuffle_partitions(spark)
    if num_tasks <= min(default_partitions, spark.sparkContext.defaultParallelism):
        return entries_df
    # Avoid the default count: Spark elides a shuffle that matches the existing partitioning, then coalesces it.
    return entries_df.repartition(
        num_tasks + 1 if num_tasks == default_partitions else num_tasks, *keys
    )


def backfill(
    entries_df: DataFrame,
    spec: CumulativeTableSpec,
    last: Period | Column,
    first: Period | None = None,
    attributes: AttributePolicy = AttributePolicy.LATEST,
    source_rows: int | None = None,
) -> DataFrame:
    """Build all snapshots through ``last``, including each entity from its first entry onward.

    The state after each entry is computed once with running aggregates and forward-filled until the
    next entry. Columns the caller does not select, including the history, are never computed.

    If ``first`` is given, snapshots start at that period and earlier entries are excluded from history
    and totals. Those entries still cause the entity to appear and supply its attribute values.

    The input is partitioned with :func:`repartition_by_source_size`, which also bounds the task size of
    downstream sorts, checks and comparisons by entity. ``source_rows`` is the row count of the source
    the entries were derived from. If omitted, the entries are counted instead.
    """
    entries_df = repartition_by_source_size(
        entries_df,
        spec.keys,
        entries_df.count() if source_rows is None else source_rows,
    )
    period = F.col(spec.period)
    entity_window = Window.partitionBy(*spec.keys).orderBy(period)
    running_window = entity_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = entity_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_in_range = F.lit(True) if first is None else period >= first

    def resolve_attribute(name: str) -> Column:
        if attributes is AttributePolicy.GREATEST:
            return F.max(name).over(full_window).alias(name)
        return F.last(name, ignorenulls=True).over(running_window).alias(name)

    def compute_running_total(name: str) -> Column:
        return (
            F.sum(F.when(is_in_range, F.col(name)).otherwise(0))
            .over(running_window)
            .alias(name)
        )

    history_batches = F.collect_list(F.when(is_in_range, F.col(spec.history))).over(
        running_window
    )
    states_df = entries_df.select(
        *spec.keys,
        *map(resolve_attribute, spec.attributes),
        *map(compute_running_total, spec.totals),
        F.flatten(history_batches).alias(spec.history),
        period.alias("_entered"),
        (F.lead(period).over(entity_window) - 1).alias("_holds_until"),
    )
    start_period = (
        F.col("_entered") if first is None else F.greatest("_entered", F.lit(first))
    )
    return (
        states_df.withColumn("_holds_until", F.least("_holds_until", F.lit(last)))
        .withColumn(
            spec.period, F.explode(periods_between(start_period, F.col("_holds_until")))
        )
        .withColumn("is_active", period == F.col("_entered"))
        .drop("_entered", "_holds_until")
    )


def build_period_spine(
    rows: DataFrame, keys: Sequence[str], period_col: str, first: Period, last: Period
) -> DataFrame:
    """Return one row per entity and period in ``first..last``, starting at the entity's first appearance.

    ``first_period`` is the period of that appearance, even if it precedes ``first``. ``is_present``
    indicates whether the entity has an input row in the period.
    """
    entities_df = rows.groupBy(*keys).agg(
        F.min(period_col).alias("first_period"),
        F.collect_set(period_col).alias("_present"),
    )
    periods = periods_between(F.greatest("first_period", F.lit(first)), F.lit(last))
    return entities_df.withColumn(period_col, F.explode(periods)).select(
        *keys,
        period_col,
        "first_period",
        F.array_contains("_present", F.col(period_col)).alias("is_present"),
    )


def unnest_history(
    snapshot_df: DataFrame, keys: Sequence[str], history_col: str
) -> DataFrame:
    """Explode a history array of structs into one flat row per element."""
    return snapshot_df.select(*keys, F.inline(history_col))


def top_improvers(
    snapshot_df: DataFrame,
    keys: Sequence[str],
    history_col: str,
    measure: str,
    top_n: int,
    skip_unknown: bool = False,
) -> DataFrame:
    """Return the ``top_n`` entities with the highest ratio of last to first ``measure``.

    A first value of 0 is treated as 1. Unless ``skip_unknown`` is set, null ratios rank first to expose
    missing data. Ties are broken by key. Adds ``position``, ``first_value``, ``last_value`` and ``ratio``.
    """
    ratios_df = snapshot_df.select(
        *keys,
        first_element(history_col)[measure].alias("first_value"),
        last_element(history_col)[measure].alias("last_value"),
    ).withColumn("ratio", safe_divide(F.col("last_value"), F.col("first_value")))
    if skip_unknown:
        ratios_df = ratios_df.filter(F.col("ratio").isNotNull())
    top_df = ratios_df.orderBy(F.desc_nulls_first("ratio"), *keys).limit(top_n)
    ranked_df = top_df.agg(
        F.sort_array(
            F.collect_list(F.struct(-F.col("ratio"), *ratios_df.columns))
        ).alias("_best")
    )
    return ranked_df.select(F.posexplode("_best").alias("_index", "_row")).select(
        (F.col("_index") + 1).alias("position"),
        *(f"_row.{name}" for name in ratios_df.columns),
    )


def count_state_transitions(
    snapshots_df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    state: Column,
    initial: str = "new",
) -> DataFrame:
    """Count entities by period, ``from_state`` and ``to_state``. Each entity starts in state ``initial``."""
    previous_state = F.lag("to_state", default=initial).over(
        Window.partitionBy(*keys).orderBy(period_col)
    )
    return (
        snapshots_df.select(*keys, period_col, state.alias("to_state"))
        .withColumn("from_state", previous_state)
        .groupBy(period_col, "from_state", "to_state")
        .agg(F.count("*").alias("entity_count"))
    )


def prune_entities(
    snapshot_df: DataFrame,
    deleted_df: DataFrame,
    keys: Sequence[str],
    idle_col: str,
    max_idle: int,
) -> DataFrame:
    """Drop entities that appear in ``deleted_df`` or whose ``idle_col`` exceeds ``max_idle``."""
    recent_df = snapshot_df.filter(F.col(idle_col) <= max_idle)
    return recent_df.join(deleted_df.select(*keys).distinct(), list(keys), "left_anti")


def _gathered(entries_df: DataFrame, spec: CumulativeTableSpec) -> DataFrame:
    """Aggregate entries into one snapshot row per entity and ``_snapshot`` period."""
    period = F.col(spec.period)
    history_batches = F.sort_array(F.collect_list(F.struct(spec.period, spec.history)))
    latest_attributes = [
        F.max_by(a, F.when(F.col(a).isNotNull(), period)).alias(a)
        for a in spec.attributes
    ]
    return (
        entries_df.groupBy(*spec.keys, "_snapshot")
        .agg(
            *latest_attributes,
            *(F.sum(name).alias(name) for name in spec.totals),
            F.flatten(history_batches[spec.history]).alias(spec.history),
            (F.max(period) == F.col("_snapshot")).alias("is_active"),
        )
        .withColumn(spec.period, F.col("_snapshot"))
        .drop("_snapshot")
    )
