"""Date and ``timestamp_ntz`` helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def as_datetime(moment: date | datetime) -> datetime:
    """Convert a date to a datetime at midnight, returning a datetime unchanged."""
    return moment if isinstance(moment, datetime) else datetime.combine(moment, time())


def timestamp_ntz_literal(moment: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(as_datetime(moment).isoformat()).cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    """Truncate the timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width bucket. ``width`` must be a whole number of seconds.

    Two timestamps at most ``width`` apart fall in the same or adjacent buckets.
    """
    seconds, remainder = divmod(width, timedelta(seconds=1))
    if seconds < 1 or remainder:
        raise ValueError("the slot width must be a positive whole number of seconds")
    return F.floor(
        (timestamp - timestamp_ntz_literal(date.min)).cast("bigint") / seconds
    )
