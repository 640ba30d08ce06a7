"""Partitioned tables that a stream appends to without rewriting existing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.sources.folders import Folder
from chronomart.sources.tables import PartitionValue, Table

BATCH_COLUMN = "batch_id"


class BatchedTable(Table):
    """A table sub-partitioned by batch ID. A replayed batch overwrites only its own sub-partitions."""

    def add(self, batch_id: int, rows: DataFrame) -> None:
        """Write ``rows`` to this batch's sub-partition of each partition they belong to."""
        batch_df = self._gathered(self._typed(rows)).withColumn(
            BATCH_COLUMN, F.lit(batch_id)
        )
        partition_cols = [self.spec.partition_by, BATCH_COLUMN]
        self._writer(batch_df).save(
            self.folder.path,
            partitionBy=partition_cols,
            partitionOverwriteMode="dynamic",
        )

    def restate(
        self, batch_id: int, partition_value: PartitionValue, rows: DataFrame
    ) -> None:
        """Overwrite an entire partition with ``rows``, which must not read from this table."""
        batch_df = (
            self._typed(rows)
            .drop(self.spec.partition_by)
            .withColumn(BATCH_COLUMN, F.lit(batch_id))
        )
        partition_path = self._partition(partition_value).path
        self._writer(batch_df).save(
            partition_path, partitionBy=BATCH_COLUMN, partitionOverwriteMode="static"
        )

    def share(self, partition_value: PartitionValue, batch_id: int) -> Folder:
        """Return the folder of a batch's sub-partition within the given partition."""
        return self._partition(partition_value) / f"{BATCH_COLUMN}={batch_id}"
