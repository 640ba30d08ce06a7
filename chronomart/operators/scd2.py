"""Type 2 slowly changing dimensions (SCD2): one row per run of unchanged attributes.

A version's start and end are both inclusive. All comparisons are null-safe, so the values A, null, A
produce three versions. Snapshots may contain exact duplicates, but not two different rows for the
same entity and period.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from chronomart.functions.bitsets import bit_mask, run_length
from chronomart.functions.comparison import all_of
from chronomart.operators.calendar import Period, with_adjacent_periods
from chronomart.operators.skew import HotKeys, lookup_join

# Periods per presence bitmap: as many as fit in a bigint with room to add 1 without overflow.
BLOCK_PERIODS = 62


@dataclass(frozen=True)
class Dimension:
    """The key, period and tracked columns of a slowly changing dimension.

    Attributes:
        keys: The non-null columns that identify an entity.
        period: The integer or date column that identifies a snapshot.
        tracked: The columns in which a change starts a new version.
        start: The history column that holds a version's first period.
        end: The history column that holds a version's last period.
    """

    keys: Sequence[str]
    period: str
    tracked: Sequence[str]
    start: str = "start_date"
    end: str = "end_date"

    def in_order(self) -> WindowSpec:
        """Return a window over an entity's versions or spans, ordered by start period."""
        return Window.partitionBy(*self.keys).orderBy(self.start)


class GapPolicy(Enum):
    """Whether a gap in an entity's snapshots closes its version."""

    BRIDGE = "never: only a change of values does"
    SPLIT_ON_MISSED_PERIOD = "whenever the entity has no row in a calendar period"
    SPLIT_ON_MISSED_SNAPSHOT = "only if other entities have rows in that period"


def stretches(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Collapse snapshots into spans of consecutive periods in which an entity had the same values.

    The periods of each entity and set of values are aggregated into bitmaps. This is a plain hash
    aggregation that removes duplicates before the shuffle, and downstream windows process a few rows
    per entity instead of one per period. Spans are also split at bitmap boundaries.
    """
    keys = dimension.keys
    tracked = dimension.tracked
    period = F.col(dimension.period)
    is_date = isinstance(snapshots.schema[dimension.period].dataType, DateType)
    bit_position = F.pmod(
        F.unix_date(period) if is_date else period, F.lit(BLOCK_PERIODS)
    )
    bitmap = F.col("_present")
    offset = F.col("_offset")
    run_starts = bitmap.bitwiseAND(F.bitwise_not(F.shiftleft(bitmap, 1)))
    start = F.col("_block") + offset
    end = start + (run_length(bitmap, offset) - 1)
    return (
        snapshots.groupBy(*keys, *tracked, (period - bit_position).alias("_block"))
        .agg(F.bit_or(bit_mask(bit_position)).alias("_present"))
        .withColumn(
            "_offset", F.explode(F.sequence(F.lit(0), F.lit(BLOCK_PERIODS - 1)))
        )
        .filter(F.bit_get(run_starts, offset) == 1)
        .select(*keys, *tracked, start.alias(dimension.start), end.alias(dimension.end))
    )


def differs_from_previous(columns: Sequence[str], window: WindowSpec) -> Column:
    """Return whether any of ``columns`` differs from the previous row in ``window``; false for the first row."""
    is_unchanged = all_of(
        F.col(name).eqNullSafe(F.lag(name).over(window)) for name in columns
    )
    return (F.row_number().over(window) > 1) & ~is_unchanged


def compute_change_streaks(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Return a ``change_indicator`` and its zero-based running sum ``streak_number`` per entity and period."""
    period = F.col(dimension.period)
    start = F.col(dimension.start)
    change_indicator = (F.col("_changed") & (period == start)).cast("int")
    return (
        _add_streak_numbers(stretches(snapshots, dimension), dimension)
        .withColumn(dimension.period, F.explode(F.sequence(start, dimension.end)))
        .select(
            *dimension.keys,
            period,
            change_indicator.alias("change_indicator"),
            "streak_number",
        )
    )


def scd2_backfill(
    snapshots: DataFrame,
    dimension: Dimension,
    gap_policy: GapPolicy = GapPolicy.BRIDGE,
    by_entity: bool = False,
) -> DataFrame:
    """Build the full SCD2 history from ``snapshots``.

    Set ``by_entity`` if the snapshots are already deduplicated and partitioned by entity, as in a
    cumulative backfill. Collapsing them into spans first would then save no work.
    """
    window = dimension.in_order()
    start = F.col(dimension.start)
    end = F.col(dimension.end)
    if by_entity:
        spans = snapshots.withColumns(
            dict.fromkeys((dimension.start, dimension.end), F.col(dimension.period))
        )
    else:
        spans = stretches(snapshots, dimension)
    previous_end = F.lag(end).over(window)
    is_new_version = previous_end.isNull() | differs_from_previous(
        dimension.tracked, window
    )
    if gap_policy is GapPolicy.SPLIT_ON_MISSED_PERIOD:
        is_new_version |= previous_end != start - 1
    elif gap_policy is GapPolicy.SPLIT_ON_MISSED_SNAPSHOT:
        spans = with_adjacent_periods(
            spans, dimension.start, dimension.end, snapshots.select(dimension.period)
        )
        is_new_version |= previous_end != F.col("_period_before")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = spans.withColumns(
        {
            "_opens": is_new_version,
            "_previous_end": previous_end,
            "_last_end": F.max(end).over(unbounded_window),
        }
    ).filter("_opens")
    # A version ends with the last span before the next version starts.
    version_end = F.coalesce(F.lead("_previous_end").over(window), F.col("_last_end"))
    return version_starts.select(
        *dimension.keys, *dimension.tracked, start, version_end.alias(dimension.end)
    )


def classify_changes(
    history: DataFrame, snapshot: DataFrame, dimension: Dimension, as_of: Period
) -> DataFrame:
    """Return the ``change_class`` of each version if ``snapshot`` were merged into the history as of ``as_of``.

    A stored version is ``historical`` unless it ends at ``as_of``. Otherwise it is ``unchanged``,
    ``changed``, or ``missing`` from the snapshot. A snapshot entity with no such open version
    produces a ``new`` row that covers the snapshot's period.
    """
    keys = dimension.keys
    start = dimension.start
    end = dimension.end
    closed_versions = history.filter(F.col(end) != as_of)
    compared = _compare_with_snapshot(history, snapshot, dimension, as_of)
    version = F.coalesce("_stored", "_seen")
    return compared.select(
        *keys, version[start].alias(start), version[end].alias(end), "change_class"
    ).unionByName(
        closed_versions.select(
            *keys, start, end, F.lit("historical").alias("change_class")
        )
    )


def scd2_increment(
    history: DataFrame, snapshot: DataFrame, dimension: Dimension, as_of: Period
) -> DataFrame:
    """Merge the next ``snapshot`` into the history as of ``as_of``.

    Unchanged open versions are extended, changed and new entities get a new version, and all other
    versions are left as they are. Only the open versions are shuffled.
    """
    keys, end = dimension.keys, dimension.end
    stored = F.col("_stored")
    incoming = F.col("_seen")
    extended = F.array(stored.withField(end, incoming[end]))
    versions = F.when(F.col("change_class") == "unchanged", extended).otherwise(
        F.array(stored, incoming)
    )
    merged = (
        _compare_with_snapshot(history, snapshot, dimension, as_of)
        .select(*keys, F.inline(versions))
        .filter(F.col(end).isNotNull())
    )
    return merged.unionByName(
        history.filter(F.col(end) != as_of).select(*merged.columns)
    )


def scd2_merge_unordered(
    history: DataFrame, updates: DataFrame, dimension: Dimension
) -> DataFrame:
    """Merge snapshot rows of any period, including late or duplicate ones, into a history that bridges gaps.

    A late-arriving row can only fall in a period in which its entity has not been observed yet, so
    each version stores in ``spans`` the contiguous ranges in which it was observed. These are enough
    to split the version exactly, and they grow with the number of gaps rather than periods.
    """
    keys = dimension.keys
    tracked = dimension.tracked
    start = dimension.start
    end = dimension.end
    spans = history.select(*keys, *tracked, F.inline("spans")).unionByName(
        stretches(updates, dimension)
    )
    window = dimension.in_order()
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        _add_streak_numbers(
            spans.withColumn("_after_gap", F.col(start) - 1 > max_previous_end),
            dimension,
        )
        .withColumn("_span", F.count_if("_after_gap").over(running_window))
        .groupBy(*keys, *tracked, "streak_number", "_span")
        .agg(F.min(start).alias(start), F.max(end).alias(end))
        .groupBy(*keys, *tracked, "streak_number")
        .agg(
            F.sort_array(F.collect_list(F.struct(start, end))).alias("spans"),
            F.min(start).alias(start),
            F.max(end).alias(end),
        )
        .drop("streak_number")
    )


def mark_current_versions(
    history: DataFrame, dimension: Dimension, as_of: Period | Column
) -> DataFrame:
    """Flag the versions that end at ``as_of`` with ``is_current`` and set their end to null."""
    end = F.col(dimension.end)
    flagged = history.withColumn("is_current", end == as_of)
    return flagged.withColumn(dimension.end, F.when(~F.col("is_current"), end))


def find_overlapping_versions(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the versions that overlap their entity's next version; empty for a valid history."""
    end = F.col(dimension.end)
    next_start = F.col("_next_start")
    return (
        history.withColumn(
            "_next_start", F.lead(dimension.start).over(dimension.in_order())
        )
        .filter(next_start.isNotNull() & (end.isNull() | (end >= next_start)))
        .drop("_next_start")
    )


def scd2_lookup(
    facts: DataFrame,
    history: DataFrame,
    dimension: Dimension,
    period_col: str,
    fact_keys: Sequence[str],
    hot_keys: HotKeys | None = None,
    where: Column | bool = True,
) -> DataFrame:
    """Point-in-time join each fact to its entity's version valid at ``period_col``, or nulls if there is none.

    A version with a null end is open-ended. The facts of a hot key are salted by ``fact_keys``.
    ``where`` is an additional join condition on the fact and the version.
    """
    fact_period = F.col(period_col)
    start = F.col(dimension.start)
    end = F.col(dimension.end)
    join_condition = (
        (start <= fact_period) & (end.isNull() | (fact_period <= end)) & where
    )
    return lookup_join(
        facts,
        history,
        dimension.keys,
        fact_keys,
        condition=join_condition,
        hot=hot_keys,
    )


def count_versions_per_period(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Count the active and newly started versions per period and combination of tracked values.

    Identical spans are counted before they are exploded, so the exploded row count does not grow with
    the number of entities.
    """
    period = dimension.period
    start = dimension.start
    end = dimension.end
    started_count = F.when(F.col(period) == F.col(start), F.col("count")).otherwise(0)
    return (
        history.groupBy(*dimension.tracked, start, end)
        .count()
        .withColumn(period, F.explode(F.sequence(start, end)))
        .groupBy(period, *dimension.tracked)
        .agg(
            F.sum("count").alias("entity_count"),
            F.sum(started_count).alias("started_count"),
        )
    )


def _compare_with_snapshot(
    history: DataFrame, snapshot: DataFrame, dimension: Dimension, as_of: Period
) -> DataFrame:
    keys = dimension.keys
    tracked = dimension.tracked
    start = dimension.start
    end = dimension.end
    period = F.col(dimension.period)
    open_versions = history.filter(F.col(end) == as_of).select(
        *keys, F.struct(*tracked, start, end).alias("_stored")
    )
    incoming_versions = (
        snapshot.select(*keys, period, *tracked)
        .distinct()
        .select(
            *keys,
            F.struct(*tracked, period.alias(start), period.alias(end)).alias("_seen"),
        )
    )
    stored = F.col("_stored")
    incoming = F.col("_seen")
    change_class = (
        F.when(stored.isNull(), "new")
        .when(incoming.isNull(), "missing")
        .when(
            all_of(stored[name].eqNullSafe(incoming[name]) for name in tracked),
            "unchanged",
        )
        .otherwise("changed")
    )
    return open_versions.join(incoming_versions, list(keys), "full").withColumn(
        "change_class", change_class
    )


def _add_streak_numbers(spans: DataFrame, dimension: Dimension) -> DataFrame:
    window = dimension.in_order()
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = spans.withColumn(
        "_changed", differs_from_previous(dimension.tracked, window)
    )
    return flagged.withColumn(
        "streak_number", F.count_if("_changed").over(running_window)
    )
