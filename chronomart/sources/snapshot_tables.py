"""Tables that store one full snapshot per period, used as the base for subsequent loads."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from chronomart.errors import MissingSnapshot
from chronomart.operators.calendar import Period, period_range
from chronomart.sources.folders import Folder
from chronomart.sources.tables import RowFilter, Table, TableSpec

logger = logging.getLogger(__name__)


class SnapshotTable(Table):
    """A table with one partition per period.

    A period is committed only once its write completes, so a load never builds on a partially
    written snapshot and an interrupted run knows where to resume.
    """

    def read(self) -> DataFrame:
        """Read all committed snapshots."""
        return self.read_partitions(set(filter(self.is_stored, self.partitions())))

    def is_stored(self, period: Period) -> bool:
        return self._partition(period).is_complete()

    def latest_period(self) -> Period | None:
        """Return the latest committed period, or ``None`` for a new table."""
        return next(
            filter(self.is_stored, sorted(self.partitions(), reverse=True)), None
        )

    def is_new(self) -> bool:
        """Return whether the table has no committed periods yet."""
        return self.latest_period() is None

    def snapshot(self, period: Period | None) -> DataFrame:
        """Read one snapshot, or no rows for ``None``. Raises :class:`MissingSnapshot` unless it is committed."""
        if period is None:
            return self._scan([])
        self._require(period)
        return self._read_period(period)

    def snapshots(self, periods: Collection[Period]) -> DataFrame:
        """Read several snapshots. Raises :class:`MissingSnapshot` unless all are committed."""
        self._require(*periods)
        return self._scan([self._partition(period) for period in periods])

    def snapshots_through(self, period: Period) -> DataFrame:
        """Read all snapshots up to and including ``period``. Raises :class:`MissingSnapshot` on any gap."""
        return self.snapshots(period_range(min([period, *self.partitions()]), period))

    def store(
        self,
        period: Period,
        rows: DataFrame,
        metadata: dict | None = None,
        settled: DataFrame | None = None,
    ) -> None:
        """Add the period column to ``rows``, validate them and write them as that period's snapshot.

        Args:
            metadata: Describes the snapshot's inputs, so a later run can detect whether it is stale.
            settled: Additional rows that an earlier write validated and that cannot conflict with ``rows``.
        """
        partition_col = self.spec.partition_by
        partition = self._partition(period)
        snapshot_df = self._typed(rows.withColumn(partition_col, F.lit(period)))
        with self._checked(snapshot_df):
            if settled is not None:
                snapshot_df = snapshot_df.unionByName(self._typed(settled))
            if self.folder.note(str(period)):
                self.write_note(period, {})
            self._write_partition(partition, snapshot_df.drop(partition_col))
        if metadata:
            self.write_note(period, metadata)
        logger.info("stored %s of %s", period, self.folder.path)

    def note(self, period: Period) -> dict:
        """Return a period's metadata, or an empty dict if the period is not committed."""
        return self.folder.note(str(period)) if self.is_stored(period) else {}

    def write_note(self, period: Period, metadata: dict) -> None:
        self.folder.write_note(str(period), metadata)

    def align(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` to match the table's bucketing. A no-op for unbucketed tables."""
        return rows

    def rebuild(self, rows: DataFrame) -> None:
        super().rebuild(rows)
        self._mark_stored(self.partitions())

    def replace_partitions(self, values: Collection[Period], rows: DataFrame) -> None:
        super().replace_partitions(values, rows)
        self._mark_stored(values)

    def _overwrite(self, rows: DataFrame, mode: str, gather: bool) -> None:
        """Write many periods at once, without caching or shuffling because the data is too large.

        Validation separately computes the few columns it needs. Each task holds a large portion
        of every period, so output files are well sized without repartitioning.
        """
        self.spec.check(rows)
        self._save(rows, mode)

    def _require(self, *periods: Period) -> None:
        for period in periods:
            if not self.is_stored(period):
                raise MissingSnapshot(f"{self.spec.name}: {period} is not stored")

    def _mark_stored(self, periods: Collection[Period]) -> None:
        for period in periods:
            self._partition(period).mark_complete()

    def _read_period(self, period: Period) -> DataFrame:
        return self._scan([self._partition(period)])


class ClusteredSnapshotTable(SnapshotTable):
    """A bucketed snapshot table, which the next load can join without shuffling it.

    Only the new period's rows and the keys to validate are shuffled, rather than every entity's full
    history. Spark supports bucketing only through its catalog, so each call temporarily registers a
    folder as an external table. The session needs permission to create such tables.
    """

    def __init__(
        self, folder: Folder, spec: TableSpec, row_filter: RowFilter, buckets: int
    ):
        super().__init__(folder, spec, row_filter)
        self.buckets = buckets

    def align(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self.buckets, *self.spec.entity)

    def _save(self, rows: DataFrame, mode: str) -> None:
        partition_col = self.spec.partition_by
        partition_clause = f"OPTIONS (partitionOverwriteMode '{mode}') PARTITIONED BY ({partition_col})"
        with self._external_table(
            self.folder, self.schema.fields, partition_clause
        ) as table_name:
            self.align(rows).select(
                self.spark.table(table_name).columns
            ).write.insertInto(table_name, overwrite=True)

    def _read_period(self, period: Period) -> DataFrame:
        with self._partition_table(self._partition(period)) as table_name:
            snapshot_df = self.spark.table(table_name).withColumn(
                self.spec.partition_by, F.lit(period)
            )
            return snapshot_df.select(*self.schema.names)

    def _write_partition(self, partition: Folder, rows: DataFrame) -> None:
        with self._partition_table(partition) as table_name:
            rows.write.insertInto(table_name, overwrite=True)

    def _partition_table(self, partition: Folder) -> AbstractContextManager[str]:
        data_fields = [
            field for field in self.schema if field.name != self.spec.partition_by
        ]
        return self._external_table(partition, data_fields)

    @contextmanager
    def _external_table(
        self, folder: Folder, fields: Sequence[StructField], partition_clause: str = ""
    ) -> Iterator[str]:
        """Register ``folder`` as a uniquely named external table. Dropping it on exit keeps the files."""
        table_name = f"{self.spec.name}_{uuid.uuid4().hex}"
        bucket_cols = ", ".join(self.spec.entity)
        folder.create()
        self.spark.sql(
            f"CREATE TABLE {table_name} ({StructType(fields).toDDL()}) USING parquet {partition_clause} "
            f"CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {self.buckets} BUCKETS LOCATION :folder",
            args={"folder": folder.uri()},
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
