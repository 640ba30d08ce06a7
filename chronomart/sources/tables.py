"""Parquet tables with declared schemas and idempotent loads.

There is no append mode. Every write overwrites either the whole table or specific partitions, so
rerunning a load produces the same result.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from copy import copy
from dataclasses import dataclass, field, replace
from datetime import date
from itertools import compress

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType

from chronomart.functions.comparison import null_safe_isin
from chronomart.operators.quality import enforce_constraints
from chronomart.scratch import cached, new_scratch_path
from chronomart.sources.folders import SUCCESS_MARKER_OPTIONS, Folder

logger = logging.getLogger(__name__)

PartitionValue = int | date | str | None
RowFilter = Callable[[DataFrame], DataFrame]

# Up to this many partitions, every task writes its own file to each. Larger writes are repartitioned first.
SMALL_PARTITION_COUNT = 4

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Name of the metadata file that tracks a partition overwrite that is staged but not yet committed.
_PENDING_METADATA = "pending"


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Parquet does not enforce constraints, so they are validated before writing.

    Attributes:
        name: The table's folder name within a warehouse.
        columns: The schema as a DDL string. Writes resolve columns by name.
        partition_by: The partition column, if any: an integer, a date or a string.
        entity: The columns hashed to distribute the rows of a sharded or bucketed table.
        key: The primary key columns, which are non-null and unique in combination.
        required: Additional non-null columns.
        labels: The allowed values of each enum column.
        small_partitions: Whether partitions stay small regardless of source volume, as with daily
            aggregated metrics.
        write_options: Options for Spark's Parquet writer.
    """

    name: str
    columns: str
    partition_by: str | None = None
    entity: Sequence[str] = ()
    key: Sequence[str] = ()
    required: Sequence[str] = ()
    labels: Mapping[str, Sequence[str]] = field(default_factory=dict)
    small_partitions: bool = False
    write_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def has_constraints(self) -> bool:
        return bool(self.key or self.required or self.labels)

    def check(self, rows: DataFrame) -> None:
        """Raise :class:`~chronomart.errors.ConstraintViolation` if ``rows`` violate a constraint."""
        if self.has_constraints:
            enforce_constraints(rows, self.name, self.key, self.required, self.labels)

    def unchecked(self) -> TableSpec:
        """Return a copy without constraints, for writers that already guarantee them."""
        return replace(self, key=(), required=(), labels={})


def admit_all(rows: DataFrame) -> DataFrame:
    return rows


class Table:
    """A Parquet table defined by a spec and a location. Opening a missing table creates it empty.

    Every write applies ``row_filter`` to its rows first.
    """

    def __init__(
        self, folder: Folder, spec: TableSpec, row_filter: RowFilter = admit_all
    ):
        self.spark = folder.spark
        self.folder = folder
        self.spec = spec
        self.admit = row_filter
        self.schema = StructType.fromDDL(spec.columns)
        folder.create()

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self._scan([self.folder])

    def read_partitions(self, values: Collection[PartitionValue]) -> DataFrame:
        """Read the given partitions without listing the files of the others."""
        return self._scan(self._existing(values))

    def partitions(self) -> list[PartitionValue]:
        """List the values of the existing partition folders."""
        prefix = f"{self.spec.partition_by}="
        names = [name for name in self.folder.names() if name.startswith(prefix)]
        return [self._partition_value(name.removeprefix(prefix)) for name in names]

    def is_built(self) -> bool:
        """Return whether a :meth:`rebuild` has completed."""
        return self.folder.is_complete()

    def footprint(self) -> DataFrame:
        """Return one row with the ``row_count``, ``file_count`` and ``stored_bytes`` of the non-empty files."""
        file_stats_df = (
            self.read().groupBy("_metadata.file_path", "_metadata.file_size").count()
        )
        return file_stats_df.agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("file_count"),
            F.sum("file_size").alias("stored_bytes"),
        ).fillna(0)

    def rebuild(self, rows: DataFrame) -> None:
        """Validate ``rows``, then overwrite the whole table with them."""
        self._overwrite(
            self._typed(rows), "static", gather=self.spec.partition_by is not None
        )
        logger.info("rebuilt %s", self.folder.path)

    def replace_partitions(
        self, values: Collection[PartitionValue], rows: DataFrame
    ) -> None:
        """Validate ``rows``, then overwrite the partitions in ``values`` with them.

        Other partitions are untouched, and a row that belongs to one of them fails the write.
        ``rows`` may read from the partitions being overwritten: the old files remain until the new
        ones are complete.
        """
        self._replace(values, rows)

    def replace_recoverably(
        self, values: Collection[PartitionValue], rows: DataFrame
    ) -> None:
        """Run a crash-safe :meth:`replace_partitions`, for rows that cannot be recomputed from a source.

        Spark swaps folders in two non-atomic steps, and a crash between them loses a partition. The rows
        are therefore staged in the checkpoint directory and validated first, so :meth:`recover` can retry
        the overwrite. Existing success markers are preserved.
        """
        if not values:
            return
        partition_names = list(map(self._partition_text, values))
        staging_path = new_scratch_path(self.spark, "staged-partitions")
        self._confined(values, rows).write.parquet(staging_path)
        self.spec.check(self.spark.read.schema(self.schema).parquet(staging_path))
        complete_flags = [self._partition(value).is_complete() for value in values]
        self.folder.write_note(
            _PENDING_METADATA,
            {
                "rows": staging_path,
                "partitions": partition_names,
                "complete": complete_flags,
            },
        )
        self.recover()

    def recover(self) -> None:
        """Complete any interrupted :meth:`replace_recoverably`. Only the table's writer may call this."""
        if pending := self.folder.note(_PENDING_METADATA):
            values = [
                self._partition_value(partition_name)
                for partition_name in pending["partitions"]
            ]
            staged_df = self.spark.read.schema(self.schema).parquet(pending["rows"])
            unchecked_table = copy(self)
            unchecked_table.spec = self.spec.unchecked()
            # Keep this table's layout but bypass the SnapshotTable override, which marks every period complete.
            Table.replace_partitions(unchecked_table, values, staged_df)
            for value in compress(values, pending.get("complete", ())):
                self._partition(value).mark_complete()
            self.folder.write_note(_PENDING_METADATA, {})

    def rewrite_partitions(self, values: Collection[PartitionValue]) -> None:
        """Rewrite the given partitions crash-safely, keeping only rows that still pass the row filter."""
        self.replace_recoverably(values, self.read_partitions(values))

    def _replace(self, values: Collection[PartitionValue], rows: DataFrame) -> None:
        if not values:
            return
        partition_col = self.spec.partition_by
        old_files = [
            (partition, partition.any_data_file())
            for partition in self._existing(values)
        ]
        self._overwrite(
            self._confined(values, rows),
            "dynamic",
            gather=len(values) > SMALL_PARTITION_COUNT,
        )
        # Dynamic partition overwrite skips partitions with no new rows, so truncate those explicitly.
        for partition, old_file in old_files:
            if old_file and (partition / old_file).exists():
                self._write_partition(partition, self._scan([]).drop(partition_col))
        logger.info("replaced %d partitions of %s", len(values), self.folder.path)

    def _confined(
        self, values: Collection[PartitionValue], rows: DataFrame
    ) -> DataFrame:
        """Cast ``rows`` to the table schema, failing at execution on any row outside the given partitions."""
        partition_col = self.spec.partition_by
        partition_error = F.raise_error(
            f"{self.spec.name}: a row lies outside the partitions being replaced"
        )
        return self._typed(rows).withColumn(
            partition_col,
            F.when(
                null_safe_isin(F.col(partition_col), values), F.col(partition_col)
            ).otherwise(partition_error),
        )

    def _overwrite(self, rows: DataFrame, mode: str, gather: bool) -> None:
        with self._checked(rows):
            self._save(self._gathered(rows) if gather else rows, mode)

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Repartition so that each small partition gets one file and large ones are split across tasks."""
        if self.spec.small_partitions:
            # Rebalancing would coalesce all partitions into one task, which writes their files sequentially.
            return rows.repartition(
                self.spark.sparkContext.defaultParallelism, self.spec.partition_by
            )
        return rows.hint("rebalance", self.spec.partition_by)

    def _typed(self, rows: DataFrame) -> DataFrame:
        return self.admit(
            rows.selectExpr(
                *(
                    f"CAST(`{c.name}` AS {c.dataType.simpleString()})"
                    for c in self.schema
                )
            )
        )

    @contextmanager
    def _checked(self, rows: DataFrame) -> Iterator[None]:
        """Validate ``rows`` against any constraints, caching them so the write does not recompute them."""
        with cached(rows) if self.spec.has_constraints else nullcontext():
            self.spec.check(rows)
            yield

    def _save(self, rows: DataFrame, mode: str) -> None:
        self._writer(rows).save(
            self.folder.path,
            partitionBy=self.spec.partition_by,
            partitionOverwriteMode=mode,
        )

    def _write_partition(self, partition: Folder, rows: DataFrame) -> None:
        self._writer(rows).save(partition.path)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return (
            rows.write.format("parquet")
            .mode("overwrite")
            .options(**SUCCESS_MARKER_OPTIONS, **self.spec.write_options)
        )

    def _scan(self, folders: Sequence[Folder]) -> DataFrame:
        if not folders:
            # limit(0) lets the optimizer treat this as an empty relation.
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*(folder.path for folder in folders)).selectExpr(
            *self.schema.names
        )

    def _existing(self, values: Collection[PartitionValue]) -> list[Folder]:
        return [
            self._partition(value) for value in self.partitions() if value in values
        ]

    def _partition(self, value: PartitionValue) -> Folder:
        return self.folder / f"{self.spec.partition_by}={self._partition_text(value)}"

    def _partition_text(self, value: PartitionValue) -> str:
        partition_name = _NULL_PARTITION if value is None else str(value)
        if not re.fullmatch(r"[\w-]+", partition_name):
            raise ValueError(f"{self.spec.name}: {value!r} cannot name a partition")
        return partition_name

    def _partition_value(self, partition_name: str) -> PartitionValue:
        data_type = self.schema[self.spec.partition_by].dataType
        if partition_name == _NULL_PARTITION:
            return None
        if isinstance(data_type, DateType):
            return date.fromisoformat(partition_name)
        return (
            int(partition_name)
            if isinstance(data_type, IntegralType)
            else partition_name
        )
