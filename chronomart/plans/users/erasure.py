"""Erasure of deleted accounts from stored history."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.concurrency import run_concurrently
from chronomart.functions.comparison import null_safe_isin
from chronomart.functions.times import ONE_DAY, timestamp_ntz_literal
from chronomart.operators.calendar import collect_distinct_periods
from chronomart.operators.merge import union_all
from chronomart.operators.skew import FILE_POSITION, lookup_join
from chronomart.plans.activity.loads import ALL_USERS
from chronomart.plans.activity.model import filter_active_events
from chronomart.plans.activity.restatement import merge_activity
from chronomart.plans.users.history import USER_VERSIONS
from chronomart.plans.users.master import USER_MASTER, build_user_master
from chronomart.plans.users.model import (
    CONTACT_COLUMNS,
    latest_contacts,
    build_open_ended_history,
)
from chronomart.plans.users.snapshots import USERS_BY_MONTH, overwrite_months
from chronomart.scratch import materialize
from chronomart.sources.erasing import erase_from_warehouse, open_for_erasure
from chronomart.sources.inputs import SOURCE_SCHEMAS, read_source
from chronomart.sources.tables import Table, TableSpec
from chronomart.sources.warehouse import Warehouse

CURRENT_CONTACTS = TableSpec("current_contacts", CONTACT_COLUMNS)

# Maps each source that contains PII to the column its partition date is derived from.
PII_SOURCES = {"user_snapshots": "snapshot_date", "crm_contacts": "updated_at"}


def user_erasure(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Erase every user with a deletion request from the stored dumps and CRM contacts.

    Returns audit counts for each daily partition. The first run creates working copies in the
    warehouse; the sources themselves are never modified. The users are also erased from all other
    warehouse tables and blocked from being loaded again.
    """
    warehouse = open_for_erasure(spark, warehouse_dir)
    requests = read_source(spark, source_dir, "user_deletions")

    def erase_from_working_copy(name: str) -> DataFrame:
        table = warehouse.table(working_copy_spec(name))
        if not table.is_built():
            partition_date = F.col(PII_SOURCES[name]).cast("date")
            table.rebuild(
                read_source(spark, source_dir, name).withColumn(
                    "partition_date", partition_date
                )
            )
        return erase_users(table, requests).select(F.lit(name).alias("table_name"), "*")

    report = union_all(
        run_concurrently(
            spark, *(partial(erase_from_working_copy, name) for name in PII_SOURCES)
        )
    )
    erase_from_warehouse(warehouse, requests)
    return report


def warehouse_erasure(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    built_as_of: date = date(2024, 3, 3),
    advance_to: date = date(2024, 3, 10),
) -> DataFrame:
    """Erase every user with a deletion request from the whole warehouse, then refresh its user tables.

    Returns the initial, erased and final counts for each of the five derived tables.
    If those tables do not exist yet, they are first built as of ``built_as_of``.
    """
    warehouse = open_for_erasure(spark, warehouse_dir)
    requests = read_source(spark, source_dir, "user_deletions")
    if not warehouse.table(CURRENT_CONTACTS).is_built():
        derive_user_tables(warehouse, source_dir, built_as_of)

    def read_user_ids() -> DataFrame:
        """Return the user ID of every stored row, plus a null row per table so that empty tables are reported."""
        null_row = spark.range(1).select(F.lit(None).cast("bigint").alias("user_id"))
        ids_by_table = {
            name: table.read().select("user_id")
            for name, table in _derived_tables(warehouse).items()
        }
        return union_all(
            df.union(null_row).withColumn("table_name", F.lit(name))
            for name, df in ids_by_table.items()
        )

    users_to_erase = requests.select(
        "user_id", F.col("user_id").alias("erased")
    ).distinct()
    rows_by_table = (
        read_user_ids().join(users_to_erase, "user_id", "left").groupBy("table_name")
    )
    audit = rows_by_table.agg(
        F.count("user_id").alias("rows_before"),
        F.count("erased").alias("rows_erased"),
        F.count_distinct("erased").alias("users_erased"),
    )
    audit = materialize(audit, "erasure-audit")
    erase_from_warehouse(warehouse, requests)
    derive_user_tables(warehouse, source_dir, advance_to)
    return audit.join(
        read_user_ids()
        .groupBy("table_name")
        .agg(F.count("user_id").alias("rows_final")),
        "table_name",
    )


def derive_user_tables(warehouse: Warehouse, source_dir: str, as_of: date) -> None:
    """Refresh the derived user tables from source rows dated on or before ``as_of``."""
    spark = warehouse.spark
    cutoff = timestamp_ntz_literal(as_of + ONE_DAY)
    dumps = read_source(spark, source_dir, "user_snapshots").filter(
        F.col("snapshot_date") <= as_of
    )
    contacts = read_source(spark, source_dir, "crm_contacts").filter(
        F.col("updated_at") < cutoff
    )
    events = read_source(spark, source_dir, "user_events").filter(
        F.col("event_time") < cutoff
    )
    run_concurrently(
        spark,
        lambda: merge_activity(
            warehouse.snapshots(ALL_USERS), filter_active_events(events), as_of
        ),
        lambda: warehouse.table(USER_MASTER).rebuild(
            build_user_master(dumps, contacts)
        ),
        lambda: warehouse.table(USER_VERSIONS).rebuild(build_open_ended_history(dumps)),
        lambda: overwrite_months(warehouse.table(USERS_BY_MONTH), dumps),
    )
    warehouse.table(CURRENT_CONTACTS).rebuild(latest_contacts(contacts))


def working_copy_spec(source: str) -> TableSpec:
    """Return the spec for the warehouse's date-partitioned copy of a source table."""
    return TableSpec(
        source,
        f"{SOURCE_SCHEMAS[source]}, partition_date date",
        partition_by="partition_date",
    )


def erase_users(table: Table, requests: DataFrame) -> DataFrame:
    """Erase the requested users by rewriting the affected partitions, and return row counts before and after."""
    table.recover()
    partition_column = table.spec.partition_by
    users_to_erase = requests.select(
        "user_id", F.lit(True).alias("is_deleted")
    ).distinct()
    flagged = lookup_join(
        table.read(), users_to_erase, ["user_id"], spread_by=FILE_POSITION
    )
    is_deleted = F.col("is_deleted").isNotNull()
    audit = materialize(
        flagged.groupBy(partition_column).agg(
            F.count("*").alias("rows_before"),
            F.count_if(is_deleted).alias("rows_erased"),
            F.count_distinct(F.when(is_deleted, F.col("user_id"))).alias(
                "users_erased"
            ),
        ),
        "erasure-audit",
    )
    affected_partitions = collect_distinct_periods(
        audit.filter(F.col("rows_erased") > 0), partition_column
    )
    table.replace_recoverably(
        affected_partitions,
        flagged.filter(
            null_safe_isin(F.col(partition_column), affected_partitions) & ~is_deleted
        ),
    )
    remaining_counts = (
        table.read().groupBy(partition_column).agg(F.count("*").alias("rows_after"))
    )
    return (
        audit.join(remaining_counts, partition_column, "left")
        .fillna(0, "rows_after")
        .select(
            partition_column, "rows_before", "rows_erased", "rows_after", "users_erased"
        )
    )


def _derived_tables(warehouse: Warehouse) -> dict[str, Table]:
    """Return the tables covered by the erasure audit, keyed by their name in the report."""
    return {
        "user_master": warehouse.table(USER_MASTER),
        "current_contacts": warehouse.table(CURRENT_CONTACTS),
        "users_by_month": warehouse.table(USERS_BY_MONTH),
        "user_history": warehouse.table(USER_VERSIONS),
        "all_users": warehouse.snapshots(ALL_USERS),
    }
