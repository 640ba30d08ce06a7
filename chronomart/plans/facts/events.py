"""Helpers for app events, which have at-least-once delivery and can arrive days late."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.operators.calendar import in_window
from chronomart.operators.dedup import first_per_key
from chronomart.operators.ranges import within_range_of


def deduplicate_events(
    events: DataFrame, *columns: str | Column, where: Column | None = None
) -> DataFrame:
    """Return ``event_id``, ``received_at`` and ``columns`` from the first delivery of each event.

    A retry may have different values, so ``where`` applies to the first delivery and cannot be pushed
    down to the input. Rows that fail it are still deduplicated, but carry only their ID and arrival time.
    """
    payload = F.struct(*columns) if where is None else F.when(where, F.struct(*columns))
    projected = events.select("event_id", "received_at", payload.alias("_values"))
    deduplicated = first_per_key(projected, ["event_id"], ["received_at"])
    return deduplicated.filter(F.col("_values").isNotNull()).select(
        "event_id", "received_at", "_values.*"
    )


def events_between(
    events: DataFrame, start: date, end: date, *columns: str | Column
) -> DataFrame:
    """Return the events with an event time in ``[start, end)``, deduplicated by :func:`deduplicate_events`.

    Deliveries outside the window matter only if they share an ID with one inside it, so the scan is
    limited to the window's ID range. When IDs increase over time, processing one day only needs that
    day's rows rather than the full table.
    """
    is_in_window = in_window("event_time", start, end)
    return deduplicate_events(
        events.filter(within_range_of(events.filter(is_in_window), "event_id")),
        *columns,
        where=is_in_window,
    )


def event_date() -> Column:
    """Return the ``event_date`` column, derived from ``event_time``."""
    return F.col("event_time").cast("date").alias("event_date")


def is_event_type(*event_types: str) -> Column:
    """Check whether ``event_type`` exactly matches one of ``event_types``."""
    return F.col("event_type").isin(*event_types)


def is_attributable() -> Column:
    """Check whether both ``user_id`` and ``event_time`` are non-null."""
    return F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
