"""Union, upsert and master record operators for combining multiple sources."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.functions.text import blank_to_null
from chronomart.operators.dedup import last_per_key


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs``, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def upsert(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update target rows that match ``source_df`` on ``keys`` and insert unmatched source rows.

    Both inputs must have the same columns and one row per key. ``merge_action`` marks each row as
    ``updated``, ``inserted`` or ``kept``. Reapplying the same source leaves the data values unchanged.
    """
    union_df = target_df.withColumn("_is_new", F.lit(False)).unionByName(
        source_df.withColumn("_is_new", F.lit(True))
    )
    action = (
        F.when(F.col("_sides") > 1, "updated")
        .when(F.col("_is_new"), "inserted")
        .otherwise("kept")
    )
    merged_df = last_per_key(union_df, keys, ["_is_new"], count_as="_sides")
    return merged_df.select(*target_df.columns, action.alias("merge_action"))


def build_master_records(
    candidates_df: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    priority_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Build one record per entity, taking each attribute from the highest-priority candidate that has it.

    Candidates are ranked by ``priority_cols``, with greater values taking precedence. Null and blank
    values are treated as missing. ``aggregates`` are also computed over each entity's candidates.
    """

    def resolve_attribute(name: str) -> Column:
        has_value = blank_to_null(F.col(name)).isNotNull()
        return F.max_by(name, F.when(has_value, F.struct(*priority_cols))).alias(name)

    return candidates_df.groupBy(*keys).agg(
        *map(resolve_attribute, attributes), *aggregates
    )
