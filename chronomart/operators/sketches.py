"""Mergeable sketches for non-additive metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**14 registers: a standard error of about 0.8%, and at most 16 KB per sketch.
DISTINCT_PRECISION = 14

# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def build_distinct_sketches(
    df: DataFrame, group_cols: Sequence[str], entity_col: str
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the distinct entities in each group."""
    return df.groupBy(*group_cols).agg(
        F.hll_sketch_agg(entity_col, DISTINCT_PRECISION).alias("sketch")
    )


def estimate_distinct(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Roll sketches up to ``group_cols``; an entity in several merged sketches counts once in the ``estimate``."""
    return sketches.groupBy(*group_cols).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate")
    )


def approx_percentiles(
    df: DataFrame, group_cols: Sequence[str], value: Column, percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact ``row_count`` and an ``estimate`` per group and ``percentile``, without sorting."""
    quantiles = [percentile / 100 for percentile in percentiles]
    summaries = df.groupBy(*group_cols).agg(
        F.count(value).alias("row_count"),
        F.percentile_approx(value, quantiles, PERCENTILE_ACCURACY).alias("estimate"),
    )
    return summaries.withColumn("percentile", F.lit(list(percentiles))).select(
        *group_cols, "row_count", F.inline(F.arrays_zip("percentile", "estimate"))
    )
