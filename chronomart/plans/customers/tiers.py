"""SCD Type 2 history of customer spending tiers, derived from a cumulative table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.arrays import last_element
from chronomart.functions.numbers import exact_money
from chronomart.functions.tiers import classify_tier
from chronomart.operators.cumulative import CumulativeTableSpec, backfill
from chronomart.operators.scd2 import Dimension, scd2_backfill
from chronomart.sources.inputs import read_source

# Exclusive lower bounds on yearly spend for the star, good and average tiers.
SPEND_THRESHOLDS = (750_000, 450_000, 250_000)

SPENDING = CumulativeTableSpec(["customer_id"], "year", "yearly_spend")
CUSTOMER_DIMENSION = Dimension(
    ["customer_id"], "year", ["tier", "is_active"], "start_year", "end_year"
)


def customer_tier_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's yearly spending tier and active status.

    An inactive customer keeps the tier from their most recent year with orders.
    """
    orders = (
        read_source(spark, source_dir, "orders")
        .filter(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
        .select(
            F.col("o_custkey").alias("customer_id"),
            F.year("o_orderdate").alias("year"),
            "o_totalprice",
        )
    )
    yearly_spend = orders.groupBy("customer_id", "year").agg(
        F.array(F.sum(exact_money(F.col("o_totalprice")))).alias("yearly_spend")
    )
    snapshots = backfill(
        yearly_spend,
        SPENDING,
        last=orders.select(F.max("year")).scalar(),
        source_rows=orders.count(),
    )
    tier = classify_tier(last_element("yearly_spend"), SPEND_THRESHOLDS)
    return scd2_backfill(
        snapshots.withColumn("tier", tier), CUSTOMER_DIMENSION, by_entity=True
    )
