"""Daily pipeline from production snapshots to master data, a revenue cube and business metrics."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.times import ONE_DAY
from chronomart.operators.calendar import filter_time_window, in_window
from chronomart.operators.cube import build_metric_cube
from chronomart.plans.facts.events import deduplicate_events, is_event_type
from chronomart.plans.quality.source_checks import require_ready
from chronomart.plans.users.model import get_latest_attributes
from chronomart.sources.inputs import read_source
from chronomart.sources.tables import TableSpec
from chronomart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

SEGMENTS = ("country", "phone_os")
_CUBE_COLUMNS = """country string, phone_os string, user_count bigint, buyer_count bigint,
    purchase_count bigint, revenue_cents bigint"""

USER_SEGMENTS = TableSpec(
    "user_segments",
    "user_id bigint, country string, phone_os string, run_date date",
    partition_by="run_date",
)
REVENUE_CUBE = TableSpec(
    "revenue_cube",
    f"rolled_up int, {_CUBE_COLUMNS}, run_date date",
    partition_by="run_date",
)
BUSINESS_METRICS = TableSpec(
    "business_metrics",
    f"level int, {_CUBE_COLUMNS}, cents_per_user double, run_date date",
    partition_by="run_date",
)


def warehouse_metrics_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = date(2024, 3, 10),
    revenue_from: date = date(2024, 1, 1),
    require_inputs: bool = False,
    redo: bool = False,
) -> DataFrame:
    """Compute users, buyers and revenue by country and phone OS, by country, and overall.

    Each stage writes its ``run_date`` partition, which the next stage reads. Unless ``redo`` is set, a
    stage already written with the same parameters and input row counts is skipped, so an interrupted run
    resumes where it stopped. An input with no rows for ``run_date`` logs a warning. With
    ``require_inputs``, the run fails if an input is missing or has too few rows.
    """
    user_snapshots = read_source(spark, source_dir, "user_snapshots").filter(
        F.col("snapshot_date") <= run_date
    )
    events = read_source(spark, source_dir, "user_events")
    if require_inputs:
        require_ready(spark, source_dir, run_date)
    for name in find_missing_inputs(run_date, user_snapshots, events):
        logger.warning("%s has no rows for %s", name, run_date)

    warehouse = Warehouse(spark, warehouse_dir)
    segments_table, cube_table, metrics_table = map(
        warehouse.snapshots, (USER_SEGMENTS, REVENUE_CUBE, BUSINESS_METRICS)
    )
    is_purchase_in_window = is_event_type("purchase") & in_window(
        "event_time", revenue_from, run_date + ONE_DAY
    )
    purchases = deduplicate_events(
        events, "user_id", "amount_cents", where=is_purchase_in_window
    )
    user_fingerprint = {"dump_rows": user_snapshots.count()}
    revenue_fingerprint = user_fingerprint | {
        "deliveries": events.count(),
        "revenue_from": str(revenue_from),
    }
    stages = (
        (
            segments_table,
            user_fingerprint,
            lambda: get_latest_attributes(user_snapshots, *SEGMENTS),
        ),
        (
            cube_table,
            revenue_fingerprint,
            lambda: revenue_cube(segments_table.snapshot(run_date), purchases),
        ),
        (
            metrics_table,
            revenue_fingerprint,
            lambda: business_metrics(cube_table.snapshot(run_date)),
        ),
    )
    for table, fingerprint, compute in stages:
        # Rewriting a stage invalidates all downstream stages.
        redo = redo or table.note(run_date) != fingerprint
        if redo:
            table.store(run_date, compute(), fingerprint)
    return metrics_table.snapshot(run_date).drop("run_date")


def find_missing_inputs(
    day: date, user_snapshots: DataFrame, events: DataFrame
) -> list[str]:
    """Return the names of the inputs that have no rows for ``day``."""
    daily_inputs = {
        "user_snapshots": user_snapshots.filter(F.col("snapshot_date") == day),
        "user_events": filter_time_window(events, "event_time", day, day + ONE_DAY),
    }
    return [name for name, df in daily_inputs.items() if df.isEmpty()]


def revenue_cube(user_segments: DataFrame, purchases: DataFrame) -> DataFrame:
    """Build the revenue cube over user segments. Each user is in one segment, so all metrics are additive."""
    user_totals = purchases.groupBy("user_id").agg(
        F.count("*").alias("purchases"), F.sum("amount_cents").alias("cents")
    )
    measures = {
        "user_count": F.lit(1),
        "buyer_count": F.col("purchases").isNotNull().cast("int"),
        "purchase_count": F.col("purchases"),
        "revenue_cents": F.col("cents"),
    }
    return build_metric_cube(
        user_segments.join(user_totals, "user_id", "left"), SEGMENTS, measures
    )


def business_metrics(cube: DataFrame) -> DataFrame:
    """Select the segment, country and grand total rollup levels from the cube and add revenue per user."""
    only_country_rolled_up = 0b10
    return cube.filter(F.col("rolled_up") != only_country_rolled_up).withColumns(
        {
            "level": F.bit_count("rolled_up"),
            "cents_per_user": F.col("revenue_cents") / F.col("user_count"),
        }
    )
