"""Bitemporal SCD Type 2 user history, tracking both when each version was valid and when it was known."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from chronomart.errors import MissingInput
from chronomart.functions.times import as_datetime
from chronomart.operators.bitemporal import history_as_known_at, revise_history
from chronomart.plans.users.model import (
    PROFILE_DIMENSION,
    PROFILE_COLUMNS,
    get_dump_arrivals,
)
from chronomart.sources.inputs import read_source
from chronomart.sources.tables import TableSpec
from chronomart.sources.warehouse import Warehouse

KNOWN_USER_VERSIONS = TableSpec(
    "known_user_versions",
    f"""{PROFILE_COLUMNS}, start_date date, end_date date, known_from timestamp_ntz, known_to timestamp_ntz,
    generation int""",
    partition_by="generation",
)


def user_scd2_bitemporal(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    arrived_before: date | None = None,
) -> DataFrame:
    """Merge newly arrived dumps into the bitemporal SCD2 history.

    Superseded versions are retained and closed by setting ``known_to``. Each run with new or changed
    input writes a new generation alongside the previous one. A late-arriving dump can split any version,
    so the source must still contain all previously processed dumps.
    """
    table = Warehouse(spark, warehouse_dir).snapshots(KNOWN_USER_VERSIONS)
    generation = table.latest_period() or 0
    stored_history = table.snapshot(generation or None).drop("generation")
    stored_metadata = table.note(generation)
    dumps = {
        day: dump
        for day, dump in get_dump_arrivals(spark, source_dir).items()
        if not arrived_before
        or dump.arrived_at < as_datetime(arrived_before)
        or str(day) in stored_metadata
    }
    metadata = {
        str(day): [dump.arrived_at.isoformat(), dump.rows]
        for day, dump in dumps.items()
    }
    # If a dump's arrival time was corrected, revise the history from the earlier of the old and new times.
    changed_dumps = [
        min(dump, stored_metadata.get(day, dump))
        for day, dump in metadata.items()
        if dump != stored_metadata.get(day)
    ]
    if not changed_dumps:
        return stored_history
    if missing_dates := sorted(stored_metadata.keys() - metadata.keys()):
        raise MissingInput(
            f"the dumps of {', '.join(missing_dates)} are needed again, but are gone"
        )
    arrivals = {day: dump.arrived_at for day, dump in dumps.items()}
    revise_from = datetime.fromisoformat(min(changed_dumps)[0])
    revised_history = revise_history(
        stored_history,
        read_source(spark, source_dir, "user_snapshots"),
        PROFILE_DIMENSION,
        arrivals,
        revise_from,
    )
    table.store(generation + 1, revised_history, metadata)
    return table.snapshot(generation + 1).drop("generation")


def user_history_as_known(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    known_on: date = date(2024, 2, 15),
) -> DataFrame:
    """Return the SCD2 user history as known at the start of ``known_on``, ignoring dumps that arrived later.

    Reads only the stored bitemporal history, building it first if the table is new.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.snapshots(KNOWN_USER_VERSIONS)
    if table.is_new():
        user_scd2_bitemporal(spark, source_dir, warehouse.folder.path)
    return history_as_known_at(
        table.snapshot(table.latest_period()).drop("generation"), known_on
    )
