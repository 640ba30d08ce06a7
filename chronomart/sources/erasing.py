"""Erase users from all data in a warehouse, regardless of which job wrote it.

The files being rewritten may be the only copy of other users' rows. Retained rows are therefore staged in
the checkpoint directory and journaled first, so the next erasure can recover a rewrite that crashed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chronomart.concurrency import run_concurrently
from chronomart.scratch import new_scratch_path
from chronomart.sources.batched_tables import BATCH_COLUMN
from chronomart.sources.folders import SUCCESS_MARKER_OPTIONS, Folder
from chronomart.sources.tables import Table, TableSpec
from chronomart.sources.warehouse import (
    ERASURE_METADATA,
    STREAMS_FOLDER,
    StoredTable,
    Warehouse,
    find_user_column,
)

JOURNAL_FOLDER = "_erasure/journal"


def open_for_erasure(spark: SparkSession, root: str | None) -> Warehouse:
    """Open a warehouse and complete any interrupted erasure."""
    warehouse = Warehouse(spark, root, erasing=True)
    if warehouse.folder.note(ERASURE_METADATA):
        _erase_blocked_users(warehouse)
    return warehouse


def erase_from_warehouse(warehouse: Warehouse, users_df: DataFrame) -> None:
    """Add each ``user_id`` in ``users_df`` to the blocklist and rewrite all data containing blocked users.

    This covers every table with a user column, including old generations and parts, and the stream
    inboxes. The blocklist is updated first, so an interrupted erasure is completed by the next one.
    Until then, other jobs cannot open the warehouse.
    """
    warehouse.bar(users_df)
    _erase_blocked_users(warehouse)


def _erase_blocked_users(warehouse: Warehouse) -> None:
    warehouse.folder.write_note(ERASURE_METADATA, {"begun": True})
    for entry in (warehouse.folder / JOURNAL_FOLDER).notes().values():
        if "rows" in entry:
            _commit_staged_rows(warehouse, entry)
        else:
            with _journal_entry(warehouse, entry):
                _open_table(warehouse, entry).recover()
    table_tasks = [
        partial(_erase_table, warehouse, *table)
        for table in warehouse.stored_tables().items()
    ]
    inbox_tasks = [
        partial(_erase_folder, warehouse, folder)
        for folder in _iter_inbox_folders(warehouse)
    ]
    run_concurrently(warehouse.spark, *table_tasks, *inbox_tasks)
    warehouse.folder.write_note(ERASURE_METADATA, {})


def _erase_table(warehouse: Warehouse, name: str, stored: StoredTable) -> None:
    partition_by = next(
        (entry.partition("=")[0] for entry in stored.folder.names() if "=" in entry),
        None,
    )
    if partition_by is None:
        _erase_folder(warehouse, stored.folder)
    elif (df := stored.folder.read_parquet()) and (user_col := find_user_column(df)):
        spec = {
            "name": name,
            "columns": df.schema.toDDL(),
            "partition_by": partition_by,
            "entity": [user_col],
        }
        if df.columns[-2:] == [partition_by, BATCH_COLUMN]:
            for subpartition in (
                warehouse.barred_rows(df)
                .select(partition_by, BATCH_COLUMN)
                .distinct()
                .collect()
            ):
                _erase_folder(
                    warehouse, warehouse.batches(TableSpec(**spec)).share(*subpartition)
                )
        else:
            _erase_partitions(
                warehouse, {"target": name, "spec": spec, "buckets": stored.buckets}
            )


def _erase_partitions(warehouse: Warehouse, entry: dict) -> None:
    with _journal_entry(warehouse, entry):
        table = _open_table(warehouse, entry)
        # An interrupted load may have left its own partition overwrite pending.
        table.recover()
        blocked_df = warehouse.barred_rows(
            table.read_partitions(set(table.partitions()))
        )
        table.rewrite_partitions(
            [
                value
                for (value,) in blocked_df.select(table.spec.partition_by)
                .distinct()
                .collect()
            ]
        )


def _open_table(warehouse: Warehouse, entry: dict) -> Table:
    spec = TableSpec(**entry["spec"])
    buckets = entry["buckets"]
    return warehouse.snapshots(spec, buckets) if buckets else warehouse.table(spec)


def _erase_folder(warehouse: Warehouse, folder: Folder) -> None:
    df = folder.read_parquet(recursiveFileLookup=True)
    if df and find_user_column(df) and not warehouse.barred_rows(df).isEmpty():
        staging_path = new_scratch_path(warehouse.spark, "kept-rows")
        warehouse.admit(df).write.parquet(staging_path)
        _commit_staged_rows(
            warehouse,
            {
                "target": folder.path.removeprefix(f"{warehouse.folder.path}/"),
                "rows": staging_path,
            },
        )


def _commit_staged_rows(warehouse: Warehouse, entry: dict) -> None:
    with _journal_entry(warehouse, entry):
        staged_df = warehouse.spark.read.parquet(entry["rows"])
        staged_df.write.options(**SUCCESS_MARKER_OPTIONS).save(
            (warehouse.folder / entry["target"]).path, "parquet", "overwrite"
        )


@contextmanager
def _journal_entry(warehouse: Warehouse, entry: dict) -> Iterator[None]:
    """Record ``entry`` in the journal and clear it only if the block succeeds."""
    journal = warehouse.folder / JOURNAL_FOLDER
    entry_id = hashlib.sha256(entry["target"].encode()).hexdigest()
    journal.write_note(entry_id, entry)
    yield
    journal.write_note(entry_id, {})


def _iter_inbox_folders(warehouse: Warehouse) -> Iterator[Folder]:
    """Yield the subfolders of each stream inbox, or the inbox itself if it directly contains data files."""
    streams_folder = warehouse.folder / STREAMS_FOLDER
    for stream_name in streams_folder.names() if streams_folder.exists() else ():
        inbox = streams_folder / stream_name / "inbox"
        entries = [
            inbox / name for name in inbox.names() if not name.startswith(("_", "."))
        ]
        yield from entries if all(entry.is_folder() for entry in entries) else [inbox]
