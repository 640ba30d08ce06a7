"""User attributes and dimensions, based on the daily dumps of the production database."""

from __future__ import annotations

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.times import ONE_DAY, as_datetime
from chronomart.operators.calendar import count_rows_per_period
from chronomart.operators.dedup import last_per_key
from chronomart.operators.scd2 import Dimension, mark_current_versions, scd2_backfill
from chronomart.operators.snapshots import scd1
from chronomart.sources.inputs import read_source

USER_ATTRIBUTES = (
    "email",
    "birthday",
    "favorite_food",
    "phone_os",
    "job_title",
    "country",
    "heart_rate",
)

PROFILE_COLUMNS = "user_id bigint, favorite_food string, phone_os string, job_title string, country string"
CONTACT_COLUMNS = """user_id bigint, contact_id bigint, updated_at timestamp_ntz, full_name string, email string,
    phone string, birthday date, job_title string, country string"""


class DumpMetadata(NamedTuple):
    """Arrival time and row count of a daily dump."""

    arrived_at: datetime
    rows: int


def get_dump_arrivals(spark: SparkSession, source_dir: str) -> dict[date, DumpMetadata]:
    """Return metadata for each non-empty dump, keyed by snapshot date.

    The arrival time is the earliest logged delivery, or the end of the snapshot date if none is logged.
    """
    arrival_log = read_source(spark, source_dir, "user_dump_arrivals")
    first_arrivals = dict(
        arrival_log.groupBy("snapshot_date")
        .agg(F.min("arrived_at").cast("string"))
        .collect()
    )
    return {
        day: DumpMetadata(
            (
                datetime.fromisoformat(first_arrivals[day])
                if day in first_arrivals
                else as_datetime(day + ONE_DAY)
            ),
            row_count,
        )
        for day, row_count in count_rows_per_period(
            read_source(spark, source_dir, "user_snapshots"), "snapshot_date"
        ).items()
    }


def build_user_dimension(*attributes: str) -> Dimension:
    """Define a user dimension that tracks the given attributes."""
    return Dimension(["user_id"], "snapshot_date", attributes)


# Tracks only the attributes that change slowly enough for an SCD2 history to be worthwhile.
PROFILE_DIMENSION = build_user_dimension(
    "favorite_food", "phone_os", "job_title", "country"
)


def build_open_ended_history(dumps: DataFrame) -> DataFrame:
    """Build the SCD2 history of all dumps, with no end date for versions present in the latest dump."""
    return mark_current_versions(
        scd2_backfill(dumps, PROFILE_DIMENSION),
        PROFILE_DIMENSION,
        dumps.select(F.max("snapshot_date")).scalar(),
    )


def get_latest_attributes(dumps: DataFrame, *attributes: str) -> DataFrame:
    """Return each user's ``attributes`` from the latest dump that contains the user."""
    return scd1(dumps, build_user_dimension(*attributes)).drop("snapshot_date")


def latest_contacts(contacts: DataFrame) -> DataFrame:
    """Return each user's latest CRM contact, breaking ties by the highest ``contact_id``."""
    return last_per_key(
        contacts.filter(F.col("user_id").isNotNull()),
        ["user_id"],
        ["updated_at", "contact_id"],
    )
