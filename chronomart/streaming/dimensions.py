"""Streaming jobs that maintain dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronomart.functions.arrays import sorted_distinct
from chronomart.operators.scd2 import scd2_merge_unordered
from chronomart.plans.activity.model import filter_active_events
from chronomart.plans.graph.box_scores import LINE_KEY
from chronomart.plans.users.model import (
    CONTACT_COLUMNS,
    PROFILE_DIMENSION,
    PROFILE_COLUMNS,
    latest_contacts,
)
from chronomart.sources.tables import TableSpec
from chronomart.sources.warehouse import Warehouse
from chronomart.streaming.changelog import Changelog
from chronomart.streaming.job import StreamingJob

STREAMED_CONTACTS = TableSpec("streamed_contacts", CONTACT_COLUMNS, entity=["user_id"])
USER_ACTIVITY = TableSpec(
    "user_activity",
    """user_id bigint, dates_active array<date>, active_days int, first_seen timestamp_ntz,
    last_seen timestamp_ntz""",
    entity=["user_id"],
)
STREAMED_USER_VERSIONS = TableSpec(
    "streamed_user_versions",
    f"""{PROFILE_COLUMNS}, start_date date, end_date date, is_latest boolean,
    spans array<struct<start_date: date, end_date: date>>""",
    entity=["user_id"],
)
PLAYER_SCORE_COUNTS = TableSpec(
    "player_score_counts",
    "player_id bigint, player_name string, pts float, games bigint",
    entity=["player_id"],
)
PLAYER_TOTALS = TableSpec(
    "player_totals",
    "player_id bigint, player_name string, number_of_games bigint, total_points double, max_points float",
    entity=["player_id"],
)


class CurrentContacts(StreamingJob):
    """Maintains each user's latest CRM contact record. A stale record never overwrites a newer one."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "current_contacts", "crm_contacts")
        self.contacts = warehouse.entities(STREAMED_CONTACTS)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.select(self.contacts.columns)
        self.contacts.merge(
            batch_id,
            updates_df,
            lambda existing_df: latest_contacts(existing_df.unionByName(updates_df)),
        )

    def read(self) -> DataFrame:
        return self.contacts.read()


class UserActivity(StreamingJob):
    """Maintains each user's distinct active dates and first and last activity timestamps."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "user_activity", "user_events")
        self.users = warehouse.entities(USER_ACTIVITY)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        active_events_df = filter_active_events(batch_df)
        activity_df = active_events_df.groupBy("user_id").agg(
            sorted_distinct("activity_date").alias("dates_active"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )

        def merge_activity(existing_df: DataFrame) -> DataFrame:
            active_dates = F.sort_array(
                F.array_distinct(F.flatten(F.collect_list("dates_active")))
            )
            return (
                existing_df.select(activity_df.columns)
                .unionByName(activity_df)
                .groupBy("user_id")
                .agg(
                    active_dates.alias("dates_active"),
                    F.min("first_seen").alias("first_seen"),
                    F.max("last_seen").alias("last_seen"),
                )
                .withColumn("active_days", F.size("dates_active"))
            )

        self.users.merge(batch_id, active_events_df, merge_activity)

    def read(self) -> DataFrame:
        return self.users.read()


class UserVersions(StreamingJob):
    """Maintains the SCD Type 2 user dimension. A late-arriving snapshot can split an existing version."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "user_versions", "user_snapshots")
        self.versions = warehouse.entities(STREAMED_USER_VERSIONS)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        is_latest = F.col("start_date") == F.max("start_date").over(
            Window.partitionBy("user_id")
        )

        def merge_versions(existing_df: DataFrame) -> DataFrame:
            return scd2_merge_unordered(
                existing_df, batch_df, PROFILE_DIMENSION
            ).withColumn("is_latest", is_latest)

        self.versions.merge(batch_id, batch_df, merge_versions)

    def read(self) -> DataFrame:
        return self.versions.read().drop("spans")


class PlayerTotals(StreamingJob):
    """Maintains one vertex per player, aggregated from the player's latest box score row in each game.

    A correction can lower a maximum, so the job also stores game counts by player, name and score.
    Each batch applies its signed deltas to those counts and recomputes totals for affected players only.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "player_totals", "game_details")
        schema = "game_id bigint, player_id bigint, loaded_at timestamp_ntz, player_name string, pts float"
        self.log = Changelog(
            warehouse, "box_score_changes", schema, LINE_KEY, ["loaded_at"], F.max_by
        )
        self.counts = warehouse.entities(PLAYER_SCORE_COUNTS)
        self.players = warehouse.entities(PLAYER_TOTALS)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        deltas_df = (
            self.log.record(batch_df, batch_id)
            .withColumnRenamed("sign", "games")
            .select(self.counts.columns)
        )
        game_count = F.col("games")

        def merge_counts(existing_df: DataFrame) -> DataFrame:
            grouped_scores = existing_df.unionByName(deltas_df).groupBy(
                "player_id", "player_name", "pts"
            )
            return grouped_scores.agg(F.sum(game_count).alias("games")).filter(
                game_count > 0
            )

        self.counts.merge(batch_id, deltas_df, merge_counts)
        totals_df = (
            self.counts.written_by(batch_id)
            .groupBy("player_id")
            .agg(
                F.max("player_name").alias("player_name"),
                F.sum(game_count).alias("number_of_games"),
                F.sum(game_count * F.col("pts").cast("double")).alias("total_points"),
                F.max("pts").alias("max_points"),
            )
        )
        self.players.put(batch_id, totals_df)

    def read(self) -> DataFrame:
        return self.players.read()


def stream_contact_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Stream CRM contacts into an SCD Type 1 table with each user's latest record."""
    return CurrentContacts(Warehouse(spark, warehouse_dir)).replay(
        source_dir, deliveries
    )


def stream_users_cumulative(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Stream events into a cumulative table with each user's full history of active dates."""
    return UserActivity(Warehouse(spark, warehouse_dir)).replay(source_dir, deliveries)


def stream_user_scd2(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Stream daily snapshots, possibly out of order or duplicated, into an SCD Type 2 user dimension."""
    return UserVersions(Warehouse(spark, warehouse_dir)).replay(source_dir, deliveries)


def stream_player_vertices(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Stream box scores into per-player totals, with corrections replacing earlier rows."""
    return PlayerTotals(Warehouse(spark, warehouse_dir)).replay(source_dir, deliveries)
