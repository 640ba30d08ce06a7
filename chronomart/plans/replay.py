"""Incremental loads that build each period from the previous one and reprocess periods affected by late data."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import islice

from pyspark.sql import DataFrame

from chronomart.errors import MissingInput
from chronomart.operators.calendar import Period
from chronomart.sources.snapshot_tables import SnapshotTable

# Takes the previous period (None for the first) and the current period, and returns the current snapshot.
Step = Callable[[Period | None, Period], DataFrame]


def replay(
    steps: Mapping[SnapshotTable, Step],
    periods: Sequence[Period],
    input_row_counts: Mapping[Period, int],
) -> Iterator[Period]:
    """Bring the tables up to date one period at a time, yielding each period that was loaded.

    Each period consumes the input dated in ``(previous period, period]``. Its snapshot metadata records
    the row counts of that input and the total for all earlier periods. A period is loaded if it is not
    fully stored or if those counts have grown, so an interrupted run resumes and a late-arriving row
    restates its own period and all later ones.

    Input may expire once it is loaded. Raises :class:`MissingInput` if a reload needs expired input.
    """
    previous_period, prior_row_count = None, 0
    for period in periods:
        input_periods = (
            p
            for p in input_row_counts
            if p <= period and (previous_period is None or p > previous_period)
        )
        available_counts = {str(p): input_row_counts[p] for p in input_periods}
        expected_counts = dict(available_counts)
        for table in steps:
            for period_key, row_count in table.note(period).get("rows", {}).items():
                expected_counts[period_key] = max(
                    row_count, expected_counts.get(period_key, 0)
                )
        metadata = {
            name: value
            for name, value in {
                "rows": expected_counts,
                "rows_before": prior_row_count,
            }.items()
            if value
        }
        stale_tables = [
            table
            for table in steps
            if not table.is_stored(period) or table.note(period) != metadata
        ]
        if stale_tables and expected_counts != available_counts:
            raise MissingInput(
                f"{period} has to be loaded again, but some of its input is gone"
            )
        for table in stale_tables:
            table.store(period, steps[table](previous_period, period), metadata)
        if stale_tables:
            yield period
        previous_period, prior_row_count = period, prior_row_count + sum(
            expected_counts.values()
        )


def replay_in_runs(
    steps: Mapping[SnapshotTable, Step],
    periods: Sequence[Period],
    input_row_counts: Mapping[Period, int],
    periods_per_run: int | None = None,
) -> None:
    """Replay all periods in batches of ``periods_per_run``, resuming each batch from the stored state."""
    if periods_per_run == 0:
        raise ValueError("a run must load at least one period")
    while (
        len(list(islice(replay(steps, periods, input_row_counts), periods_per_run)))
        == periods_per_run
    ):
        pass
