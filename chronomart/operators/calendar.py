"""Helpers for time windows and periods. Periods are consecutive integers (such as years) or consecutive dates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.times import as_datetime, date_range, timestamp_ntz_literal

Period = int | date


def period_range(first: Period, last: Period) -> list[Period]:
    """Return every period from ``first`` through ``last``."""
    return (
        date_range(first, last)
        if isinstance(first, date)
        else list(range(first, last + 1))
    )


def periods_between(first: Column, last: Column) -> Column:
    """Return an array of the periods from ``first`` through ``last``, or null if ``last`` precedes ``first``."""
    return F.when(first <= last, F.sequence(first, last))


def period_series(
    spark: SparkSession, first: Period, last: Period, period_col: str
) -> DataFrame:
    """Return one row per period from ``first`` through ``last``."""
    periods = periods_between(F.lit(first), F.lit(last))
    return spark.range(1, numPartitions=1).select(F.explode(periods).alias(period_col))


def collect_distinct_periods(df: DataFrame, period_col: str) -> list[Period]:
    """Collect the distinct non-null periods of ``df`` in ascending order. The calendar bounds the result size."""
    distinct_periods = df.select(period_col).dropna().distinct()
    return sorted(value for (value,) in distinct_periods.collect())


def count_rows_per_period(df: DataFrame, period_col: str | Column) -> dict[Period, int]:
    """Return the row count of each non-null period."""
    return {
        value: count
        for value, count in df.groupBy(period_col).count().collect()
        if value is not None
    }


def with_adjacent_periods(
    spans: DataFrame, start_col: str, end_col: str, periods: DataFrame
) -> DataFrame:
    """Add the nearest of ``periods`` on either side of each span, as ``_period_before`` and ``_period_after``.

    ``periods`` must have a single column that contains the start and end of every span.
    """
    sorted_periods = (
        periods.toDF("_period")
        .distinct()
        .agg(F.sort_array(F.collect_list("_period")).alias("_all"))
    )
    calendar = sorted_periods.select(
        "_all", F.posexplode("_all").alias("_index", "_period")
    )
    for join_key, offset, output_col in (
        (start_col, -1, "_period_before"),
        (end_col, 1, "_period_after"),
    ):
        neighbors = calendar.select(
            F.col("_period").alias(join_key),
            F.get("_all", F.col("_index") + offset).alias(output_col),
        )
        # Safe to broadcast: one row per period, regardless of the number of entities.
        spans = spans.join(F.broadcast(neighbors), join_key)
    return spans


def in_window(time_col: str, start: date | datetime, end: date | datetime) -> Column:
    """Return a predicate that tests whether ``time_col`` is in the half-open interval ``[start, end)``.

    Both bounds are required, because an open-ended window would make the result depend on the run date.
    """
    if start is None or end is None:
        raise ValueError("a window needs both its start and its end")
    if as_datetime(end) < as_datetime(start):
        raise ValueError("a window cannot end before it starts")
    return (F.col(time_col) >= timestamp_ntz_literal(start)) & (
        F.col(time_col) < timestamp_ntz_literal(end)
    )


def filter_time_window(
    df: DataFrame, time_col: str, start: date | datetime, end: date | datetime
) -> DataFrame:
    """Keep the rows that satisfy :func:`in_window`. The bounds are pushed down to the scan."""
    return df.filter(in_window(time_col, start, end))


def arrival_window_conditions(time_col: str, cutoffs: Sequence[date]) -> list[Column]:
    """Return predicates that split rows into incremental loads: one up to each ascending cutoff, one for the rest."""
    if list(cutoffs) != sorted(cutoffs):
        raise ValueError("the cutoffs of loads must ascend")
    before_cutoff = [
        F.lit(False),
        *(F.col(time_col) < timestamp_ntz_literal(cutoff) for cutoff in cutoffs),
        F.lit(True),
    ]
    return [
        ~previous & current
        for previous, current in zip(before_cutoff, before_cutoff[1:])
    ]
