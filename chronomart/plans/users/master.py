"""User master data, reconciled from the production dumps and the support desk's CRM contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.text import normalize_text
from chronomart.operators.components import connected_components, build_star_edges
from chronomart.operators.merge import build_master_records, upsert
from chronomart.plans.users.model import latest_contacts, get_latest_attributes
from chronomart.scratch import materialize
from chronomart.sources.inputs import read_source
from chronomart.sources.tables import TableSpec
from chronomart.sources.warehouse import Warehouse

SHARED_ATTRIBUTES = ("email", "birthday", "job_title", "country")
_SHARED_COLUMNS = (
    "user_id bigint, email string, birthday date, job_title string, country string"
)

USER_DIMENSION = TableSpec(
    "user_dimension",
    f"{_SHARED_COLUMNS}, merge_action string",
    entity=["user_id"],
    key=["user_id"],
)
USER_MASTER = TableSpec(
    "user_master",
    f"{_SHARED_COLUMNS}, full_name string, phone string, in_snapshots boolean, contact_count bigint",
    key=["user_id"],
)


def user_dimension_upsert(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each user's latest CRM contact into the stored user dimension.

    A new table is first seeded with each user's latest dump row. Only records not already merged are
    written. ``merge_action`` is ``kept`` for rows that still come from the dumps.
    """
    dimension = Warehouse(spark, warehouse_dir).entities(USER_DIMENSION)
    if dimension.latest_version() < 0:
        users = get_latest_attributes(
            read_source(spark, source_dir, "user_snapshots"), *SHARED_ATTRIBUTES
        )
        dimension.put(0, users.withColumn("merge_action", F.lit("kept")))
    contacts = read_source(spark, source_dir, "crm_contacts").drop(
        "full_name", "phone", "remarks"
    )
    source = materialize(
        latest_contacts(contacts).select("user_id", *SHARED_ATTRIBUTES),
        "latest-contacts",
    )
    target = dimension.rows_for(source.select("user_id"))
    updates = source.subtract(
        target.filter(F.col("merge_action") != "kept").drop("merge_action")
    )
    merged = upsert(target.drop("merge_action"), updates, ["user_id"])
    dimension.update(merged.filter(F.col("merge_action") != "kept"))
    return dimension.read()


def user_master_data(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store one master record per user: the latest dump row, with nulls filled from CRM contacts, newest first."""
    master = Warehouse(spark, warehouse_dir).table(USER_MASTER)
    master.rebuild(
        build_user_master(
            *(
                read_source(spark, source_dir, name)
                for name in ("user_snapshots", "crm_contacts")
            )
        )
    )
    return master.read()


def build_user_master(dumps: DataFrame, contacts: DataFrame) -> DataFrame:
    """Build one master record per user from the dumps and CRM contacts."""
    dump_records = get_latest_attributes(dumps, *SHARED_ATTRIBUTES).withColumn(
        "is_dump", F.lit(True)
    )
    contact_records = contacts.filter(F.col("user_id").isNotNull()).withColumn(
        "is_dump", F.lit(False)
    )
    return build_master_records(
        dump_records.unionByName(contact_records, allowMissingColumns=True),
        ["user_id"],
        [*SHARED_ATTRIBUTES, "full_name", "phone"],
        ["is_dump", "updated_at", "contact_id"],
        F.bool_or("is_dump").alias("in_snapshots"),
        F.count("contact_id").alias("contact_count"),
    )


def user_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster CRM contacts that are transitively linked by a shared account, email or phone number."""
    contacts = read_source(spark, source_dir, "crm_contacts")
    identifiers = {
        "account": F.col("user_id").cast("string"),
        "email": normalize_text(F.col("email")),
        "phone": F.trim("phone"),
    }
    contact_identifiers = (
        contacts.withColumns(identifiers)
        .unpivot("contact_id", list(identifiers), "kind", "identifier")
        .filter(F.col("identifier") != "")
    )
    clusters = connected_components(
        contacts.select("contact_id", "user_id"),
        "contact_id",
        build_star_edges(contact_identifiers, "contact_id", ["kind", "identifier"]),
        F.count("*").alias("contact_count"),
        F.count_distinct("user_id").alias("account_count"),
    )
    return clusters.withColumnRenamed("component_id", "cluster_id")
