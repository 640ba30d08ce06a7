"""The warehouse directory in which jobs store their tables."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from chronomart.errors import LoadError, NotAWarehouse, UnfinishedErasure
from chronomart.operators.skew import HotKeys, lookup_join
from chronomart.scratch import new_scratch_path
from chronomart.sources.batched_tables import BatchedTable
from chronomart.sources.entity_tables import EntityTable, VersionedTable
from chronomart.sources.folders import Folder
from chronomart.sources.snapshot_tables import ClusteredSnapshotTable, SnapshotTable
from chronomart.sources.tables import Table, TableSpec

# Empty subdirectory that marks a directory as a warehouse.
WAREHOUSE_MARKER = "_chronomart"

STREAMS_FOLDER = "_streams"

# Column names that hold the user ID in tables and raw logs.
USER_COLUMNS = ("user_id", "uid")
BLOCKED_USERS = TableSpec("_erasure/barred_users", "user_id bigint", entity=["user_id"])

# Metadata entry for an erasure that has started rewriting tables but has not finished.
ERASURE_METADATA = "erasure"

_TABLE_FOLDER_PATTERN = re.compile(
    r"(?P<table>[^_.].*?)(_in_(?P<buckets>\d+)_buckets)?"
)


class StoredTable(NamedTuple):
    """A table's location and, if it is clustered, its bucket count."""

    folder: Folder
    buckets: int | None


def find_user_column(df: DataFrame) -> str | None:
    """Return the name of the user ID column, or None if there is none."""
    return next((name for name in USER_COLUMNS if name in df.columns), None)


class Warehouse:
    """A directory of tables. ``root`` defaults to a new directory under the shared checkpoint directory.

    Loads overwrite tables, so ``root`` must be new, empty or an existing warehouse. This prevents a
    mistyped path from destroying unrelated files.

    Once a user is blocked, that user's rows are filtered out of all later writes, by any job to any table.
    While an erasure is unfinished, the warehouse can only be opened with ``erasing=True``.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, erasing: bool = False
    ):
        self.spark = spark
        self.folder = Folder(spark, root or new_scratch_path(spark, "warehouse"))
        self.folder.create()
        marker = self.folder / WAREHOUSE_MARKER
        if not (self.folder.is_empty() or marker.exists()):
            raise NotAWarehouse(f"{root} holds files that this library did not write")
        marker.create()
        if self.folder.note(ERASURE_METADATA) and not erasing:
            raise UnfinishedErasure(
                f"an erasure of {root} has not ended; if it was stopped, run it again"
            )

    def table(self, spec: TableSpec) -> Table:
        """Open a table that is written in full or by partition."""
        return Table(self.folder / spec.name, spec, self.admit)

    def snapshots(self, spec: TableSpec, buckets: int | None = None) -> SnapshotTable:
        """Open a table with one full snapshot per period. With ``buckets``, a new table is clustered by entity.

        Files with different bucket counts cannot be mixed, so the count is part of the directory name
        and a table keeps the layout it was created with.
        """
        existing = self.stored_tables().get(spec.name)
        if existing:
            if buckets and buckets != existing.buckets:
                raise LoadError(
                    f"{spec.name} is already stored, and not in {buckets} buckets"
                )
            buckets = existing.buckets
        if buckets:
            return ClusteredSnapshotTable(
                self.folder / f"{spec.name}_in_{buckets}_buckets",
                spec,
                self.admit,
                buckets,
            )
        return SnapshotTable(self.folder / spec.name, spec, self.admit)

    def entities(self, spec: TableSpec) -> EntityTable:
        """Open a current-state table that is maintained by upserts."""
        return EntityTable(self.folder / spec.name, spec, self.admit)

    def versions(self, spec: TableSpec) -> VersionedTable:
        """Open an append-only table that is versioned by batch ID."""
        return VersionedTable(self.folder / spec.name, spec, self.admit)

    def batches(self, spec: TableSpec) -> BatchedTable:
        """Open a partitioned table that streaming micro-batches append to."""
        return BatchedTable(self.folder / spec.name, spec, self.admit)

    def bar(self, users_df: DataFrame) -> None:
        """Add users to the blocklist so their rows are rejected. Only ``user_id`` is stored."""
        blocklist = EntityTable(self.folder / BLOCKED_USERS.name, BLOCKED_USERS)
        blocklist.update(
            users_df.select("user_id")
            .dropna()
            .distinct()
            .join(blocklist.read(), "user_id", "left_anti")
        )

    def admit(self, df: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
        """Filter out blocked users' rows. A stream cannot be counted, so it requires explicit ``hot_keys``."""
        needs_filter = (
            find_user_column(df) and (self.folder / BLOCKED_USERS.name).exists()
        )
        return self._against_the_bar(df, "left_anti", hot_keys) if needs_filter else df

    def barred_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to blocked users."""
        return self._against_the_bar(df, "left_semi")

    def stored_tables(self) -> dict[str, StoredTable]:
        """Return the tables that have been written to, keyed by name."""
        return {
            match["table"]: StoredTable(
                self.folder / name, int(match["buckets"]) if match["buckets"] else None
            )
            for name in self.folder.names()
            if (match := _TABLE_FOLDER_PATTERN.fullmatch(name))
            and not (self.folder / name).is_empty()
        }

    def _against_the_bar(
        self, df: DataFrame, how: str, hot_keys: HotKeys | None = None
    ) -> DataFrame:
        user_column = find_user_column(df)
        blocklist = EntityTable(self.folder / BLOCKED_USERS.name, BLOCKED_USERS)
        return lookup_join(
            df,
            blocklist.read().toDF(user_column),
            [user_column],
            df.columns,
            how,
            hot=hot_keys,
        )
