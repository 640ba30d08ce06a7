"""Base class for streaming jobs: a Parquet file source, a checkpoint and a merge per micro-batch."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chronomart.operators.calendar import count_rows_per_period
from chronomart.sources.folders import SUCCESS_MARKER_OPTIONS, Folder
from chronomart.sources.inputs import SOURCE_SCHEMAS, read_source, source_path
from chronomart.sources.warehouse import STREAMS_FOLDER, Warehouse

# The arrival time column of each streaming source.
ARRIVAL_COLUMNS = {
    "user_events": "received_at",
    "raw_logs": "rcv_ts",
    "user_snapshots": "snapshot_date",
    "crm_contacts": "updated_at",
    "game_details": "loaded_at",
}

MAX_BATCH_BYTES = 256 * 2**30

# By default Spark ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


class StreamingJob(ABC):
    """Incrementally updates warehouse tables from deliveries of one source table."""

    output_mode = "append"

    def __init__(self, warehouse: Warehouse, name: str, source: str):
        self.spark = warehouse.spark
        self.source = source
        self.admit = warehouse.admit
        self.inbox = warehouse.folder / STREAMS_FOLDER / name / "inbox"
        self.checkpoint = warehouse.folder / STREAMS_FOLDER / name / "checkpoint"
        self.inbox.create()
        self._watched = self.inbox
        self._batch_bytes = MAX_BATCH_BYTES

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the streaming DataFrame that feeds :meth:`merge`; by default, the input directory's rows."""
        # Inbox subdirectories are deliveries; table subdirectories are partitions whose names encode a column.
        is_inbox = self._watched is self.inbox
        return (
            spark.readStream.schema(SOURCE_SCHEMAS[self.source])
            .options(
                recursiveFileLookup=is_inbox,
                maxBytesPerTrigger=self._batch_bytes,
                maxFileAge=MAX_FILE_AGE,
            )
            .parquet(self._watched.path)
        )

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the target tables. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def deliver(self, name: str, df: DataFrame) -> None:
        """Write ``df`` to a subdirectory of the inbox, unless that delivery is already complete."""
        delivery_folder = self.inbox / name
        if not delivery_folder.is_complete():
            self.admit(df).write.options(**SUCCESS_MARKER_OPTIONS).parquet(
                delivery_folder.path, mode="overwrite"
            )

    def watch(self, table_folder: Folder, batch_bytes: int = MAX_BATCH_BYTES) -> None:
        """Read a source table's files in place instead of reading from the inbox."""
        self._watched, self._batch_bytes = table_folder, batch_bytes

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query from its checkpoint, with a trigger such as ``processingTime="1 hour"``."""
        return (
            self.stream(self.spark)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda batch_df, batch_id: self.merge(self.admit(batch_df), batch_id)
            )
            .option("checkpointLocation", self.checkpoint.path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all new files in the input directory in micro-batches, then stop."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def replay(self, source_dir: str, deliveries: int) -> DataFrame:
        """Stream an entire archived source table, unmodified, and return the result.

        A table with at least ``deliveries`` files is read in place, in roughly that many micro-batches,
        and a rerun reads only new files.

        A file cannot be split across micro-batches, so a table with fewer files is copied into the inbox
        in arrival date ranges with similar row counts, and the stream reads only the inbox from then on.
        The query stops after each delivery and restarts from its checkpoint for the next, as it would
        in a scheduled run. A rerun skips completed deliveries.
        """
        source_df = read_source(self.spark, source_dir, self.source)
        table_folder = Folder(self.spark, source_path(source_dir, self.source))
        if (
            self.inbox.is_empty()
            and table_folder.is_folder()
            and len(source_df.inputFiles()) >= deliveries
        ):
            self.watch(
                table_folder,
                min(
                    MAX_BATCH_BYTES, math.ceil(table_folder.total_bytes() / deliveries)
                ),
            )
            self.catch_up()
            return self.read()
        arrival_date = F.col(ARRIVAL_COLUMNS[self.source]).cast("date")
        for start, end, row_count in _split_into_balanced_ranges(
            count_rows_per_period(source_df, arrival_date), deliveries
        ):
            self.deliver(
                f"{start}-to-{end}-{row_count}-rows",
                source_df.filter(arrival_date.between(str(start), str(end))),
            )
            self.catch_up()
        return self.read()


def _split_into_balanced_ranges(
    rows_per_day: Mapping[date, int], max_ranges: int
) -> Iterator[tuple[date, date, int]]:
    """Split the days into up to ``max_ranges`` ranges; yield each range's first day, last day and row count."""
    total_rows = sum(rows_per_day.values())
    cumulative_rows = 0
    days_by_range = defaultdict(list)
    for day in sorted(rows_per_day):
        days_by_range[cumulative_rows * max_ranges // total_rows].append(day)
        cumulative_rows += rows_per_day[day]
    for days in days_by_range.values():
        yield days[0], days[-1], sum(rows_per_day[day] for day in days)
