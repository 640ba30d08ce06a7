"""Test that the operators work unmodified on sample tables that no job was written for."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from chronomart.operators.cumulative import CumulativeTableSpec, backfill
from chronomart.operators.funnel import compute_funnel_depth
from chronomart.operators.pairs import generate_member_pairs
from chronomart.operators.scd2 import (
    Dimension,
    count_versions_per_period,
    scd2_backfill,
)
from tests.comparison import collect_sorted_rows


@pytest.fixture
def sample(spark, data_dir):
    return lambda table_name: spark.read.parquet(
        str(data_dir / "sf0.01" / f"{table_name}.parquet")
    )


def test_scd2_version_counts_match_yearly_order_snapshots(sample):
    yearly_orders_df = (
        sample("orders")
        .groupBy("o_custkey", F.year("o_orderdate").alias("year"))
        .agg(F.array(F.count("*")).alias("order_counts"))
    )
    snapshots_df = backfill(
        yearly_orders_df,
        CumulativeTableSpec(["o_custkey"], "year", "order_counts"),
        last=2001,
    )
    activity_dim = Dimension(["o_custkey"], "year", ["is_active"])
    version_counts_df = count_versions_per_period(
        scd2_backfill(snapshots_df, activity_dim), activity_dim
    ).drop("started_count")
    assert snapshots_df.count() == 10_067
    assert collect_sorted_rows(version_counts_df) == collect_sorted_rows(
        snapshots_df.groupBy("year", "is_active").count()
    )


def test_generates_supplier_pairs_per_order(sample):
    suppliers_df = sample("lineitem").select("l_orderkey", "l_suppkey").distinct()
    assert (
        generate_member_pairs(suppliers_df, ["l_orderkey"], ["l_suppkey"]).count()
        == 113_589
    )


def test_funnel_depth_with_one_day_max_gap(sample):
    steps = [F.col("event_type") == step for step in ("view", "click", "purchase")]
    views_df = compute_funnel_depth(
        sample("events"), ["user_id"], "event_id", "ts", steps, timedelta(days=1)
    )
    assert views_df.filter("depth = 3").count() == 237
