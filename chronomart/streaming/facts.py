"""Streaming jobs that build fact tables from raw logs and app events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.comparison import null_safe_isin
from chronomart.functions.numbers import sum_or_zero
from chronomart.functions.times import hour_start
from chronomart.operators.calendar import collect_distinct_periods
from chronomart.operators.funnel import join_subsequent_events
from chronomart.operators.skew import lookup_join
from chronomart.plans.facts.events import is_event_type
from chronomart.plans.logs import loads as logs
from chronomart.plans.logs.parsing import parse_lines
from chronomart.scratch import cached, materialize
from chronomart.sources.tables import TableSpec
from chronomart.sources.warehouse import Warehouse
from chronomart.streaming.changelog import Changelog
from chronomart.streaming.job import StreamingJob

STREAMED_ACTIONS = TableSpec(
    "streamed_action_facts", logs.ACTION_FACTS.columns, partition_by="occurred_on"
)
STREAMED_QUARANTINE = TableSpec(
    "streamed_log_quarantine",
    f"{logs.QUARANTINE.columns}, batch_id bigint",
    partition_by="batch_id",
)
HOURLY_METRICS = TableSpec(
    "hourly_metrics",
    "hour_start timestamp_ntz, event_type string, event_count bigint, amount_cents bigint",
    entity=["hour_start"],
)
NOTIFICATION_CLICKS = TableSpec(
    "notification_clicks",
    """sent_event_id bigint, click_event_id bigint, notification_id bigint, user_id bigint,
    campaign_id bigint, sent_at timestamp_ntz, clicked_at timestamp_ntz""",
    entity=["sent_event_id"],
)

CLICK_WINDOW = timedelta(minutes=5)


class ActionFacts(StreamingJob):
    """Maintains one valid fact per shop action, partitioned by day, and quarantines invalid log lines.

    New facts are appended to their day's partition, however late they arrive. A partition is rebuilt
    from the changelog only when a line with an earlier arrival order supersedes one of its facts.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "action_facts", "raw_logs")
        self.log = Changelog(
            warehouse,
            "action_changes",
            STREAMED_ACTIONS.columns,
            ["action_id"],
            logs.ARRIVAL_ORDER,
        )
        self.facts = warehouse.batches(STREAMED_ACTIONS)
        self.quarantine = warehouse.snapshots(STREAMED_QUARANTINE)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_lines(batch_df)) as parsed_df:
            self.quarantine.store(batch_id, logs.filter_rejected_lines(parsed_df))
            changes_df = self.log.record(logs.filter_valid_lines(parsed_df), batch_id)
        self.facts.add(batch_id, changes_df.filter(F.col("sign") > 0))
        for day in collect_distinct_periods(
            changes_df.filter(F.col("sign") < 0), "occurred_on"
        ):
            day_changes_df = self.log.table.written_through(batch_id).filter(
                null_safe_isin(F.col("occurred_on"), [day])
            )
            self.facts.restate(batch_id, day, self.log.counting_rows(day_changes_df))

    def read(self) -> DataFrame:
        return self.facts.read().select(*logs.FACT_COLUMNS)


class HourlyMetrics(StreamingJob):
    """Maintains event counts and amounts per hour and event type by applying each batch's signed deltas."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "hourly_metrics", "user_events")
        self.log = _open_event_changelog(
            warehouse, "counted_event_changes", "amount_cents bigint"
        )
        self.metrics = warehouse.entities(HOURLY_METRICS)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = self.log.record(batch_df, batch_id).filter(
            F.col("event_time").isNotNull()
        )
        sign = F.col("sign")
        event_count = F.col("event_count")
        deltas_df = changes_df.select(
            hour_start(F.col("event_time")),
            "event_type",
            sign,
            sign * F.col("amount_cents"),
        )
        deltas_df = deltas_df.toDF(*self.metrics.columns)
        hourly_df = (
            self.metrics.rows_for(deltas_df.select("hour_start"), batch_id - 1)
            .unionByName(deltas_df)
            .groupBy("hour_start", "event_type")
            .agg(
                F.sum(event_count).alias("event_count"),
                sum_or_zero("amount_cents").alias("amount_cents"),
            )
        )
        self.metrics.put(
            batch_id,
            hourly_df.filter(event_count > 0),
            cleared=deltas_df.filter(event_count < 0),
        )

    def read(self) -> DataFrame:
        return self.metrics.read()


class NotificationClicks(StreamingJob):
    """Maintains the clicks matched to each notification ``sent`` event.

    Matches are recomputed for every notification that a batch affects. Unlike appending new matches,
    this also retracts the matches of a retry that has since been superseded by an earlier delivery.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "notification_clicks", "user_events")
        extra_columns = "notification_id bigint, user_id bigint, campaign_id bigint"
        self.log = _open_event_changelog(
            warehouse, "notification_event_changes", extra_columns
        )
        self.matches = warehouse.entities(NOTIFICATION_CLICKS)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        is_sent_or_click = is_event_type("sent", "click")
        changes_df = self.log.record(batch_df, batch_id).filter(is_sent_or_click)
        affected_df = self.log.table.written_for(
            changes_df.select("notification_id"), batch_id, spread_by=["event_id"]
        )
        affected_df = materialize(
            affected_df.filter(is_sent_or_click), "notification-events"
        )
        events_df = self.log.counting_rows(affected_df)
        sent_df = events_df.filter(is_event_type("sent")).withColumnsRenamed(
            {"event_id": "sent_event_id", "event_time": "sent_at"}
        )
        clicks_df = events_df.filter(is_event_type("click")).select(
            "notification_id",
            F.col("event_id").alias("click_event_id"),
            F.col("event_time").alias("clicked_at"),
        )
        matched_df = join_subsequent_events(
            sent_df,
            clicks_df,
            ["notification_id"],
            "sent_event_id",
            "sent_at",
            "clicked_at",
            CLICK_WINDOW,
        )
        # Only notifications with a retracted event can lose a match.
        retracted_keys_df = (
            changes_df.filter(F.col("sign") < 0).select("notification_id").distinct()
        )
        candidates_df = lookup_join(
            affected_df.filter(is_event_type("sent")),
            retracted_keys_df,
            ["notification_id"],
            ["event_id"],
            "left_semi",
        )
        # A sent event that moved to another notification in an earlier batch keeps its matches there.
        net_df = candidates_df.groupBy("event_id").agg(
            F.sum("sign").alias("sign"), F.max("written_in").alias("written_in")
        )
        cleared_df = net_df.filter(
            (F.col("sign") > 0) | (F.col("written_in") == batch_id)
        )
        self.matches.put(
            batch_id,
            matched_df,
            cleared_df.withColumnRenamed("event_id", "sent_event_id"),
        )

    def read(self) -> DataFrame:
        return self.matches.read()


def stream_facts_from_logs(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Stream raw logs into a validated fact table with one row per action."""
    return ActionFacts(Warehouse(spark, warehouse_dir)).replay(source_dir, deliveries)


def stream_hourly_metrics(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Stream events into hourly counts and amounts per type that stay exact despite retries and late data."""
    return HourlyMetrics(Warehouse(spark, warehouse_dir)).replay(source_dir, deliveries)


def stream_notification_clicks(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Stream events and match each click to its notification, regardless of arrival order."""
    return NotificationClicks(Warehouse(spark, warehouse_dir)).replay(
        source_dir, deliveries
    )


def _open_event_changelog(
    warehouse: Warehouse, name: str, extra_columns: str
) -> Changelog:
    """Open a changelog that keeps each event's first delivery, even if its event time or type is null."""
    base_columns = "event_id bigint, received_at timestamp_ntz, event_time timestamp_ntz, event_type string"
    return Changelog(
        warehouse,
        name,
        f"{base_columns}, {extra_columns}",
        ["event_id"],
        ["received_at"],
    )
