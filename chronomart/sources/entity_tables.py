"""Log-structured tables for incremental updates, where write cost scales with the changed rows.

Each version is written as a new part and is committed only when that write completes, so a failure
loses no data and rewriting a version is idempotent. Compaction is tiered: every eighth version compacts
the seven preceding parts, every 64th also the seven preceding compacted parts, and so on. Readers thus
open few parts, and write amplification is logarithmic. Superseded parts are not deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronomart.operators.ranges import within_range_of
from chronomart.operators.skew import lookup_join
from chronomart.scratch import materialize
from chronomart.sources.folders import Folder
from chronomart.sources.snapshot_tables import SnapshotTable
from chronomart.sources.tables import RowFilter, TableSpec, admit_all

PARTS_PER_TIER = 8

# Name of the metadata file that stores an entity table's name, schema and entity key for readers.
LAYOUT_METADATA = "entities"


def get_live_parts(version: int) -> list[int]:
    """Return the parts that together cover versions 0 through ``version``, newest first."""
    parts = []
    while version >= 0:
        parts.append(version)
        versions_covered = 1
        while (version + 1) % (versions_covered * PARTS_PER_TIER) == 0:
            versions_covered *= PARTS_PER_TIER
        version -= versions_covered
    return parts


class VersionedTable:
    """An append-only table with consecutive versions. Parts are sorted by ``spec.entity``."""

    def __init__(
        self, folder: Folder, spec: TableSpec, row_filter: RowFilter = admit_all
    ):
        self.folder = folder
        self.entity = list(spec.entity)
        self.admit = row_filter
        schema_ddl = f"{spec.columns}, written_in bigint, part bigint"
        self._parts = SnapshotTable(
            folder, replace(spec, columns=schema_ddl, partition_by="part")
        )

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 for a new table."""
        latest = self._parts.latest_period()
        return -1 if latest is None else latest

    def written_by(self, version: int) -> DataFrame:
        """Return the rows written by ``version``."""
        return (
            self._parts.snapshot(version)
            .filter(F.col("written_in") == version)
            .drop("part")
        )

    def written_through(self, version: int) -> DataFrame:
        """Return the rows written up to and including ``version``, with their ``written_in`` column."""
        return self._parts.snapshots(get_live_parts(version)).drop("part")

    def written_for(
        self, keys_df: DataFrame, version: int, spread_by: Sequence[str] = ()
    ) -> DataFrame:
        """Semi-join :meth:`written_through` with ``keys_df``, skipping files outside its first column's range.

        For skewed keys, pass ``spread_by``: columns whose values vary among the rows of a hot key.
        """
        rows = self.written_through(version)
        if version < 0:
            return rows
        pruned_df = rows.filter(within_range_of(keys_df, keys_df.columns[0]))
        if spread_by:
            return lookup_join(
                pruned_df, keys_df.distinct(), keys_df.columns, spread_by, "left_semi"
            )
        return pruned_df.join(keys_df.distinct(), keys_df.columns, "left_semi")

    def append(self, version: int, rows: DataFrame) -> None:
        """Append ``rows`` as ``version``, compacting earlier parts when a tier is full."""
        rows = self.admit(rows).withColumn("written_in", F.lit(version))
        if parts_to_compact := set(get_live_parts(version - 1)) - set(
            get_live_parts(version)
        ):
            existing_df = self._parts.snapshots(parts_to_compact).drop("part")
            rows = self._compacted(
                existing_df.unionByName(
                    rows.select(existing_df.columns)
                ).repartitionByRange(*self.entity)
            )
        self._parts.store(version, rows.sortWithinPartitions(*self.entity))

    def _compacted(self, rows: DataFrame) -> DataFrame:
        return rows


class EntityTable(VersionedTable):
    """A merge-on-read table of current state: a version replaces all rows of each entity it writes."""

    def __init__(
        self, folder: Folder, spec: TableSpec, row_filter: RowFilter = admit_all
    ):
        super().__init__(
            folder, replace(spec, columns=f"{spec.columns}, is_row boolean"), row_filter
        )
        self.columns = StructType.fromDDL(spec.columns).names
        self._layout = {
            "name": spec.name,
            "columns": spec.columns,
            "entity": self.entity,
        }

    def read(self, *metadata_cols: str) -> DataFrame:
        """Return the current rows, plus any requested metadata columns such as ``written_in``."""
        version = self.latest_version()
        return self._current(self.written_through(version), version, *metadata_cols)

    def rows_for(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Look up rows by full or partial entity key, as of ``version`` (the latest by default)."""
        version = self.latest_version() if version is None else version
        return self._current(self.written_for(keys_df, version), version)

    def put(
        self, version: int, rows: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by entity. Entities in ``cleared`` lose their old rows even if they have no new ones."""
        rows = rows.select(*self.columns, F.lit(True).alias("is_row"))
        if cleared is not None:
            tombstones_df = cleared.select(
                *self.entity, F.lit(False).alias("is_row")
            ).distinct()
            rows = rows.unionByName(tombstones_df, allowMissingColumns=True)
        if version == 0:
            self.folder.write_note(LAYOUT_METADATA, self._layout)
        self.append(version, rows)

    def merge(
        self,
        version: int,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``merge_fn`` to the previous version's rows for the entities in ``changes_df`` and upsert the result."""
        self.put(
            version,
            merge_fn(self.rows_for(changes_df.select(self.entity), version - 1)),
        )

    def update(self, rows: DataFrame) -> None:
        """Upsert ``rows`` as the next version, skipping the write if there are none."""
        rows = materialize(self.admit(rows.select(self.columns)), "changes")
        if not rows.isEmpty():
            self.put(self.latest_version() + 1, rows)

    def _current(self, rows: DataFrame, version: int, *metadata_cols: str) -> DataFrame:
        latest_df = self._compacted(rows) if len(get_live_parts(version)) > 1 else rows
        return latest_df.filter("is_row").select(*self.columns, *metadata_cols)

    def _compacted(self, rows: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self.entity).orderBy(F.desc("written_in"))
        )
        return (
            rows.withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )
