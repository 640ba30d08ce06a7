"""Maintain an SCD Type 2 history table, stored as one generation (a full version) per period.

A merge reads the previous generation and writes a new one alongside it. Merges are therefore
idempotent, and a failed merge leaves all earlier generations intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.operators.calendar import Period
from chronomart.operators.scd2 import Dimension, scd2_increment
from chronomart.sources.snapshot_tables import SnapshotTable


def merge_generation(
    history: SnapshotTable,
    dimension: Dimension,
    snapshot: DataFrame,
    previous_period: Period,
    period: Period,
) -> None:
    """Merge ``snapshot`` into the history as of ``previous_period`` and store the result under ``period``.

    Raises :class:`~chronomart.errors.MissingSnapshot` if no history is stored for ``previous_period``.
    """
    previous_history = history.snapshot(previous_period)
    is_open = F.col(dimension.end) == previous_period
    merged = scd2_increment(
        previous_history.filter(is_open), snapshot, dimension, previous_period
    )
    history.store(period, merged, settled=previous_history.filter(~is_open))
