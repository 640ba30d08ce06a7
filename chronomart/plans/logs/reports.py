"""Data quality and profiling reports for the raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronomart.functions.numbers import sum_or_zero
from chronomart.plans.logs.parsing import parse_lines, with_parsed_message
from chronomart.sources.inputs import read_source


def log_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count log lines per day and outcome: accepted, duplicate or a rejection reason."""
    received_date = F.col("received_date")
    reason = F.col("reason")
    count = F.col("count")
    # Pre-aggregate so each action has one row per day, regardless of how often it was retried.
    daily_counts = (
        parse_lines(read_source(spark, source_dir, "raw_logs"))
        .groupBy(
            F.when(reason.isNull(), F.col("action_id")).alias("action_id"),
            F.col("received_at").cast("date").alias("received_date"),
            reason,
        )
        .count()
    )
    # One valid line per action is accepted, on its earliest day. All other lines are duplicates or rejected.
    accepted = (
        reason.isNull()
        & (received_date == F.min(received_date).over(Window.partitionBy("action_id")))
    ).cast("bigint")
    outcome_counts = F.create_map(
        F.lit("accepted"),
        "accepted",
        F.coalesce(reason, F.lit("duplicate")),
        count - F.col("accepted"),
    )
    return (
        daily_counts.withColumn("accepted", accepted)
        .select(received_date, F.explode(outcome_counts).alias("outcome", "count"))
        .filter(count > 0)
        .groupBy(received_date, "outcome")
        .agg(F.sum(count).alias("line_count"))
        .withColumn(
            "share",
            F.col("line_count")
            / F.sum("line_count").over(Window.partitionBy(received_date)),
        )
    )


def log_context_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each key of the free-form context map: frequency, null count, cardinality and most common value."""
    context = F.col("context")
    value = F.col("value")
    count = F.col("count")
    return (
        with_parsed_message(read_source(spark, source_dir, "raw_logs"))
        .select(F.col("message.ctx").alias("context"))
        .withColumn("context_key", F.explode(F.array_distinct(F.map_keys(context))))
        .groupBy("context_key", context[F.col("context_key")].alias("value"))
        .count()
        .groupBy("context_key")
        .agg(
            F.sum(count).alias("line_count"),
            sum_or_zero(F.when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_values"),
            F.min_by(value, F.when(value.isNotNull(), F.struct(-count, value))).alias(
                "top_value"
            ),
        )
    )
