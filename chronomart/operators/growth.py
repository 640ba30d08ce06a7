"""Growth analytics on a single snapshot of a cumulative activity table.

Inputs have one row per entity, with its distinct active dates in ascending order in ``dates_active``.
Identical intervals are counted before being exploded into days, so no entity-by-day rows are
generated and the shuffle size depends only on the date range.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.functions.arrays import first_element
from chronomart.operators.calendar import period_series, periods_between


def growth_accounting(snapshot_df: DataFrame, last_date: date) -> DataFrame:
    """Count entities by ``activity_date`` and ``state``, starting from each entity's first active date.

    An entity is ``new`` on its first active date. After that, it is ``retained`` if active on both the
    current and previous day, ``resurrected`` if active on only the current day, ``churned`` if active
    on only the previous day, and ``stale`` otherwise.
    """
    active_date = F.col("_active")
    idle_days = F.datediff("activity_date", "_active")
    active_state = (
        F.when(F.col("_before").isNull(), "new")
        .when(F.col("_before") == active_date - 1, "retained")
        .otherwise("resurrected")
    )
    state = (
        F.when(idle_days == 0, F.col("_arrival"))
        .when(idle_days == 1, "churned")
        .otherwise("stale")
    )
    return (
        _build_activity_intervals(snapshot_df, last_date)
        .groupBy("_active", "_until", active_state.alias("_arrival"))
        .count()
        .withColumn(
            "activity_date", F.explode(periods_between(active_date, F.col("_until")))
        )
        .groupBy("activity_date", state.alias("state"))
        .agg(F.sum("count").alias("entity_count"))
    )


def rolling_actives(
    snapshot_df: DataFrame,
    window_days: Mapping[str, int],
    first_date: date,
    last_date: date,
) -> DataFrame:
    """Compute the exact number of active entities in each trailing window ending on ``activity_date``.

    Each entity is counted only by its most recent active date, so distinct counts reduce to sums.
    """
    idle_days = F.datediff("activity_date", "_active")
    interval_end = F.least("_until", F.col("_active") + (max(window_days.values()) - 1))
    counts_df = (
        _build_activity_intervals(snapshot_df, last_date)
        .groupBy("_active", interval_end.alias("_until"))
        .count()
        .withColumn(
            "activity_date",
            F.explode(periods_between(F.col("_active"), F.col("_until"))),
        )
        .groupBy("activity_date")
        .agg(
            *(
                F.sum(F.when(idle_days < days, F.col("count"))).alias(name)
                for name, days in window_days.items()
            )
        )
    )
    date_spine_df = period_series(
        snapshot_df.sparkSession, first_date, last_date, "activity_date"
    )
    return date_spine_df.join(counts_df, "activity_date", "left").fillna(0)


def weekly_retention(snapshot_df: DataFrame, last_date: date) -> DataFrame:
    """Compute cohort size, active entities and retention by ``cohort_week`` and ``week_number``.

    Weeks start on Monday. An entity's cohort is the week of its first active date, which is week 0.
    """
    cohort_week = F.trunc(first_element("dates_active"), "week")

    def to_week_number(day: Column) -> Column:
        return F.floor(F.datediff(day, "cohort_week") / 7).cast("int")

    active_dates = F.filter("dates_active", lambda day: day <= last_date)
    active_week = F.col("_seen_in")
    entity_count = F.col("count")
    return (
        snapshot_df.withColumn("cohort_week", cohort_week)
        .select(
            "cohort_week",
            F.explode(
                F.array_distinct(F.transform(active_dates, to_week_number))
            ).alias("_seen_in"),
        )
        .groupBy("cohort_week", "_seen_in")
        .count()
        .groupBy("cohort_week")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(active_week, entity_count))
            ).alias("_active_by_week")
        )
        .withColumn(
            "week_number",
            F.explode(F.sequence(F.lit(0), to_week_number(F.lit(last_date)))),
        )
        .select(
            "cohort_week",
            "week_number",
            F.col("_active_by_week")[0].alias("cohort_size"),
            F.coalesce(F.col("_active_by_week")[F.col("week_number")], F.lit(0)).alias(
                "active_entities"
            ),
        )
        .withColumn("retention", F.col("active_entities") / F.col("cohort_size"))
    )


def _build_activity_intervals(snapshot_df: DataFrame, last_date: date) -> DataFrame:
    """Return each active date with the previous one and the day before the next, capped at ``last_date``."""
    active_dates = F.col("dates_active")
    index = F.col("_index")
    return snapshot_df.select(
        active_dates, F.posexplode(active_dates).alias("_index", "_active")
    ).select(
        "_active",
        F.get(active_dates, index - 1).alias("_before"),
        F.least(F.get(active_dates, index + 1) - 1, F.lit(last_date)).alias("_until"),
    )
