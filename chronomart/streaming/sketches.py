"""Streaming sketch aggregation whose state is small enough for Spark's built-in state store."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from chronomart.operators.sketches import estimate_distinct
from chronomart.operators.skew import HotKeys
from chronomart.plans.activity.growth import ACTIVE_USER_SKETCHES, build_daily_sketches
from chronomart.sources.inputs import SOURCE_SCHEMAS
from chronomart.sources.warehouse import Warehouse
from chronomart.streaming.job import StreamingJob

STATE_PARTITIONS = 8

STREAMED_SKETCHES = replace(ACTIVE_USER_SKETCHES, name="streamed_active_user_sketches")


class ActiveUserSketches(StreamingJob):
    """Maintains a sketch of active users per day and device using a streaming aggregation.

    The state is one bounded-size sketch per day and device, so it can be retained indefinitely and late
    events never need to be dropped. Sketches ignore duplicates, so retries need no deduplication.
    Users already blocked when the stream starts are excluded; counted users cannot be removed from a sketch.
    """

    output_mode = "complete"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "active_user_sketches", "user_events")
        self.sketches = warehouse.table(STREAMED_SKETCHES)

    def stream(self, spark: SparkSession) -> DataFrame:
        # Spark creates one state store per shuffle partition, and state this small needs only a few.
        stream_session = spark.newSession()
        stream_session.conf.set("spark.sql.shuffle.partitions", STATE_PARTITIONS)
        static_df = spark.read.schema(SOURCE_SCHEMAS[self.source]).parquet(
            self._watched.path, recursiveFileLookup=True
        )
        return build_daily_sketches(
            self.admit(super().stream(stream_session), HotKeys(static_df, ["user_id"]))
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sketches.rebuild(batch_df)

    def read(self) -> DataFrame:
        return estimate_distinct(
            self.sketches.read(), ["activity_date"]
        ).withColumnRenamed("estimate", "approx_users")


def stream_approx_daily_users(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Stream events into active-user sketches and return approximate daily active user counts."""
    return ActiveUserSketches(Warehouse(spark, warehouse_dir)).replay(
        source_dir, deliveries
    )
