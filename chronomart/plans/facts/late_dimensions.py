"""Handle late-arriving dimensions: load denormalized facts immediately and repair them as user snapshots arrive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronomart.functions.comparison import null_safe_isin
from chronomart.functions.times import as_datetime
from chronomart.operators.calendar import arrival_window_conditions
from chronomart.operators.scd2 import Dimension, scd2_lookup, stretches
from chronomart.operators.skew import HotKeys
from chronomart.plans.daily_facts import merge_facts
from chronomart.plans.facts.events import event_date, deduplicate_events
from chronomart.plans.users.model import get_dump_arrivals
from chronomart.sources.inputs import read_source
from chronomart.sources.tables import Table, TableSpec
from chronomart.sources.warehouse import Warehouse

# A user's snapshot row is valid from its snapshot date until that user's next loaded snapshot.
USER_LOOKUP_DIMENSION = Dimension(
    ["user_id"],
    "snapshot_date",
    ["country", "phone_os"],
    start="dimension_date",
    end="valid_until",
)

LOADED_USER_DAYS = TableSpec(
    "loaded_user_days",
    "user_id bigint, country string, phone_os string, snapshot_date date",
    "snapshot_date",
)
PROFILED_EVENT_FACTS = TableSpec(
    "profiled_event_facts",
    """event_id bigint, user_id bigint, event_type string, amount_cents bigint, event_date date,
    country string, phone_os string, dimension_date date, first_dimension_date date,
    first_values struct<country: string, phone_os: string>, received_at timestamp_ntz""",
    partition_by="event_date",
)


def facts_late_dimension_repair(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_cutoffs: Sequence[date] = (date(2024, 2, 1), date(2024, 3, 1)),
) -> DataFrame:
    """Load events with the user attributes available at load time, and repair them as late snapshots arrive.

    Runs one batch for the data received before each cutoff, and a final batch for the rest. Each fact
    uses its user's latest loaded snapshot on or before the event date. The result also includes the
    snapshot date used at initial load and whether the attributes have changed since.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    fact_table = warehouse.table(PROFILED_EVENT_FACTS)
    snapshot_table = warehouse.snapshots(LOADED_USER_DAYS)
    events = read_source(spark, source_dir, "user_events")
    snapshots = read_source(spark, source_dir, "user_snapshots").select(
        snapshot_table.schema.names
    )
    arrivals = get_dump_arrivals(spark, source_dir)
    loaded_dates = set()
    batch_ends = [*map(as_datetime, load_cutoffs), datetime.max]
    for batch_end, is_in_batch in zip(
        batch_ends, arrival_window_conditions("received_at", load_cutoffs)
    ):
        new_dates = {
            day for day, arrival in arrivals.items() if arrival.arrived_at < batch_end
        } - loaded_dates
        loaded_dates |= new_dates
        dates_to_write = [
            day
            for day in new_dates
            if snapshot_table.note(day) != {"rows": arrivals[day].rows}
        ]
        snapshot_table.replace_partitions(
            dates_to_write,
            snapshots.filter(
                null_safe_isin(F.col("snapshot_date"), dates_to_write)
            ).distinct(),
        )
        for day in dates_to_write:
            snapshot_table.write_note(day, {"rows": arrivals[day].rows})
        if new_dates:
            repair_facts(
                fact_table, snapshot_table.snapshots(new_dates), min(new_dates)
            )
        # Include snapshots that an earlier run loaded but that are no longer in the source.
        expired_dates = set(snapshot_table.partitions()) - arrivals.keys()
        insert_new_events(
            fact_table,
            events.filter(is_in_batch),
            snapshot_table.snapshots(loaded_dates | expired_dates),
        )
    was_repaired = F.struct(*USER_LOOKUP_DIMENSION.tracked) != F.col("first_values")
    return (
        fact_table.read()
        .withColumn("was_repaired", was_repaired)
        .drop("first_values", "received_at")
    )


def insert_new_events(
    fact_table: Table, deliveries: DataFrame, snapshots: DataFrame
) -> None:
    """Insert the new events in ``deliveries``, enriched with user attributes from ``snapshots``."""
    events = deduplicate_events(
        deliveries, "user_id", "event_type", "amount_cents", event_date()
    )
    initial_load_columns = {
        "first_dimension_date": F.col("dimension_date"),
        "first_values": F.struct(*USER_LOOKUP_DIMENSION.tracked),
    }
    enriched = _with_user_attributes(
        events, snapshots, HotKeys(deliveries, ["user_id"])
    )
    merge_facts(
        fact_table,
        enriched.withColumns(initial_load_columns),
        "event_id",
        ["received_at"],
    )


def repair_facts(
    fact_table: Table, new_snapshots: DataFrame, min_snapshot_date: date
) -> None:
    """Update stored facts where a new snapshot, dated ``min_snapshot_date`` or later, is closer to the event date."""
    if affected_dates := [
        day for day in fact_table.partitions() if day and day >= min_snapshot_date
    ]:
        existing = (
            fact_table.read_partitions(affected_dates)
            .drop(*USER_LOOKUP_DIMENSION.tracked)
            .withColumnRenamed("dimension_date", "stored_date")
        )
        has_newer_snapshot = F.coalesce(
            F.col("dimension_date") > F.col("stored_date"),
            F.col("dimension_date").isNotNull(),
        )
        # Most facts already use the snapshot from their event date. Skip them, as none can be closer.
        candidates = existing.filter(
            F.col("user_id").isNotNull()
            & ~F.col("stored_date").eqNullSafe(F.col("event_date"))
        )
        repaired = _with_user_attributes(candidates, new_snapshots).filter(
            has_newer_snapshot
        )
        merge_facts(
            fact_table,
            repaired,
            "event_id",
            ["received_at"],
            refresh=True,
            in_place=True,
        )


def _with_user_attributes(
    events: DataFrame, snapshots: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    enriched = scd2_lookup(
        events,
        _build_user_versions(snapshots),
        USER_LOOKUP_DIMENSION,
        "event_date",
        ["event_id"],
        hot,
    )
    snapshot_date = F.when(
        F.col("last_dumped").isNotNull(), F.least("event_date", "last_dumped")
    )
    return enriched.withColumn(USER_LOOKUP_DIMENSION.start, snapshot_date).drop(
        "last_dumped"
    )


def _build_user_versions(snapshots: DataFrame) -> DataFrame:
    """Collapse consecutive unchanged daily snapshots into user versions, with the last date in ``last_dumped``."""
    intervals = stretches(snapshots, USER_LOOKUP_DIMENSION).withColumnRenamed(
        USER_LOOKUP_DIMENSION.end, "last_dumped"
    )
    user_window = Window.partitionBy("user_id").orderBy(
        USER_LOOKUP_DIMENSION.start, "last_dumped"
    )
    max_previous_end = F.max("last_dumped").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # Conflicting rows for a user in one snapshot create a nested interval, which must not close the enclosing one.
    outer_intervals = intervals.withColumn(
        "_is_inner", F.col("last_dumped") <= max_previous_end
    ).filter("_is_inner IS NOT TRUE")
    return outer_intervals.withColumn(
        USER_LOOKUP_DIMENSION.end,
        F.lead(USER_LOOKUP_DIMENSION.start).over(user_window) - 1,
    ).drop("_is_inner")
