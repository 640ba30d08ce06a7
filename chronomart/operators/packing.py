"""Compact storage layouts for tables that grow with each period, such as nightly prices per listing.

Inputs have one row per entity and period, so the number of periods bounds the size of a packed row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_array(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Collect each entity's periods and values into the struct array ``output_col``, in ascending period order."""
    return df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(period_col, *value_cols))).alias(
            output_col
        )
    )


def pack_map(
    df: DataFrame, keys: Sequence[str], map_key: Column, value_col: str, output_col: str
) -> DataFrame:
    """Collect each entity's non-null values into the map ``output_col``, keyed by ``map_key``."""
    entry = F.when(F.col(value_col).isNotNull(), F.struct(map_key, value_col))
    return df.groupBy(*keys).agg(
        F.map_from_entries(F.sort_array(F.collect_list(entry))).alias(output_col)
    )


def partition_and_sort_by_entity(
    df: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Repartition flat rows by entity and sort each partition by key and period.

    This makes equal values adjacent so that Parquet's run-length encoding can compress them. It must
    be the last step before the write, since any later shuffle destroys the ordering.
    """
    return df.repartition(*keys).sortWithinPartitions(*keys, period_col)
