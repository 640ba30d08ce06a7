"""Cubes of additive and non-additive metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.bitsets import bit_mask, word_index
from chronomart.functions.numbers import sum_or_zero
from chronomart.operators.skew import shuffle_partitions

# Use several hash ranges per shuffle partition so that ranges are spread evenly across partitions.
RANGES_PER_PARTITION = 8


def build_metric_cube(
    df: DataFrame,
    dimensions: Sequence[str],
    sums: Mapping[str, Column],
    distinct: str | None = None,
) -> DataFrame:
    """Aggregate metrics over every subset of ``dimensions``.

    ``rolled_up`` is the grouping ID, which distinguishes subtotals from null dimension values. It has
    one bit set per rolled-up dimension, with the first dimension as the most significant bit.
    ``sums`` are additive metrics that default to 0 when there are no values. If ``distinct`` is
    given, ``distinct_count`` is the exact number of distinct non-null values in that column.

    The input is pre-aggregated to the finest grain, so only those rows are replicated per grouping
    set. Distinct values are tracked as bitmaps, which, unlike distinct counts, can be rolled up.
    """
    distinct_cols = [distinct] if distinct else []
    base_df = df.groupBy(*dimensions, *distinct_cols).agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    rolled_up = F.grouping_id().cast("int").alias("rolled_up")
    totals = [sum_or_zero(name).alias(name) for name in sums]
    if not distinct:
        return base_df.cube(*dimensions).agg(rolled_up, *totals)

    # Dense-rank values within each hash range so that any 64 of them fit in one bitmap word, whatever their type.
    rank = F.dense_rank().over(Window.partitionBy("_range").orderBy(distinct))
    num_ranges = RANGES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    word_keys = ["_range", "_word"]
    bitmaps_df = (
        base_df.withColumn("_range", F.pmod(F.xxhash64(distinct), F.lit(num_ranges)))
        .withColumns(
            {
                "_word": word_index(rank),
                "_bits": F.when(F.col(distinct).isNotNull(), bit_mask(rank)),
            }
        )
        .groupBy(*word_keys, *dimensions)
        .agg(F.bit_or("_bits").alias("_bits"), *totals)
    )
    subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    return (
        bitmaps_df.groupingSets(
            [[*word_keys, *subset] for subset in subsets], *word_keys, *dimensions
        )
        .agg(rolled_up, F.bit_count(F.bit_or("_bits")).alias("distinct_count"), *totals)
        .groupBy(*dimensions, "rolled_up")
        .agg(*totals, sum_or_zero("distinct_count").alias("distinct_count"))
    )


def check_additivity(
    df: DataFrame, entity_col: str, dimensions: Sequence[str]
) -> DataFrame:
    """Check, for each dimension, whether the distinct entity counts per value sum to the overall count.

    This holds if and only if no entity has more than one value. Null is treated as a separate value.
    """
    string_df = df.select(
        entity_col, *(F.col(name).cast("string") for name in dimensions)
    )
    unpivoted_df = string_df.unpivot(
        entity_col, list(dimensions), "dimension", "_value"
    ).distinct()
    is_entity_row = F.col("_per_entity")
    return (
        unpivoted_df.groupingSets(
            [["dimension", entity_col], ["dimension", "_value"]],
            "dimension",
            entity_col,
            "_value",
        )
        .agg(
            F.count("*").alias("_rows"),
            (F.grouping(entity_col) == 0).alias("_per_entity"),
        )
        .groupBy("dimension")
        .agg(
            F.count_if(~is_entity_row).alias("value_count"),
            F.sum(F.when(is_entity_row, F.col("_rows"))).alias("summed_entities"),
            F.count_if(is_entity_row).alias("total_entities"),
            F.count_if(is_entity_row & (F.col("_rows") > 1)).alias(
                "overlapping_entities"
            ),
        )
        .withColumn("is_additive", F.col("summed_entities") == F.col("total_entities"))
    )
