"""Load shop actions into a fact table and quarantine invalid log lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.concurrency import run_concurrently
from chronomart.operators.calendar import filter_time_window
from chronomart.operators.dedup import first_per_key
from chronomart.plans.daily_facts import merge_facts
from chronomart.plans.logs.parsing import ACTIONS, parse_lines
from chronomart.scratch import cached
from chronomart.sources.inputs import read_source
from chronomart.sources.tables import TableSpec
from chronomart.sources.warehouse import Warehouse

# Deduplication keeps the first valid line per action in this order.
ARRIVAL_ORDER = ("received_at", "rec_id")

# Columns exposed to consumers. The table also stores the partition column and the source record ID.
FACT_COLUMNS = (
    "action_id",
    "user_id",
    "action",
    "occurred_at",
    "received_at",
    "quantity",
    "device",
)

ACTION_FACTS = TableSpec(
    "action_facts",
    """action_id bigint, user_id bigint, action string, occurred_at timestamp_ntz,
    received_at timestamp_ntz, quantity bigint, device string, rec_id bigint, occurred_on date""",
    partition_by="occurred_on",
    key=["action_id"],
    required=["user_id", "action", "occurred_at", "received_at"],
    labels={"action": ACTIONS},
)
QUARANTINE = TableSpec(
    "log_quarantine",
    """rec_id bigint, received_at timestamp_ntz, src_host string, action_id bigint, user_id bigint,
    msg string, reason string, received_on date""",
    partition_by="received_on",
)


def facts_from_logs(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Write one fact per action, partitioned by day, and quarantine invalid lines with a rejection reason.

    Pass both ``start`` and ``end`` to process only the lines received in that window. Existing facts
    are retained even if their lines are no longer in the source.
    """
    logs = read_source(spark, source_dir, "raw_logs")
    warehouse = Warehouse(spark, warehouse_dir)
    load_lines(
        warehouse,
        filter_time_window(logs, "rcv_ts", start, end) if start or end else logs,
    )
    return warehouse.table(ACTION_FACTS).read().select(*FACT_COLUMNS)


def load_lines(warehouse: Warehouse, logs: DataFrame) -> None:
    """Merge raw log lines into the fact and quarantine tables.

    Validation runs before deduplication, so an invalid first attempt does not mask a
    valid retry.
    """
    facts = warehouse.table(ACTION_FACTS)
    quarantine = warehouse.table(QUARANTINE)
    with cached(parse_lines(logs)) as parsed_lines:
        deduplicated = first_per_key(
            filter_valid_lines(parsed_lines), ACTION_FACTS.key, ARRIVAL_ORDER
        )
        run_concurrently(
            warehouse.spark,
            lambda: merge_facts(facts, deduplicated, "action_id", ARRIVAL_ORDER),
            lambda: merge_facts(
                quarantine,
                filter_rejected_lines(parsed_lines),
                "rec_id",
                ["received_at"],
            ),
        )


def filter_valid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that pass validation, including retries, projected to the fact table schema."""
    occurred_on = F.col("occurred_at").cast("date").alias("occurred_on")
    return parsed_lines.filter(F.col("reason").isNull()).select(
        *FACT_COLUMNS, "rec_id", occurred_on
    )


def filter_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that fail validation, adding their arrival date as ``received_on``."""
    return parsed_lines.filter(F.col("reason").isNotNull()).withColumn(
        "received_on", F.col("received_at").cast("date")
    )
