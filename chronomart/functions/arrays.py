"""Helpers for reading and building the array columns that store an entity's history."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_element(items: Column | str) -> Column:
    """Return the first element, or null for an empty array."""
    return F.try_element_at(items, F.lit(1))


def last_element(items: Column | str) -> Column:
    """Return the last element, or null for an empty array."""
    return F.try_element_at(items, F.lit(-1))


def array_sum(numbers: Column, sum_type: str) -> Column:
    """Sum an array's non-null elements as ``sum_type``, returning 0 if there are none."""
    return F.aggregate(
        F.array_compact(numbers), F.lit(0).cast(sum_type), lambda acc, x: acc + x
    )


def consecutive_run_lengths(ascending: Column) -> Column:
    """Return the lengths of consecutive runs in distinct ascending integers: [3, 4, 7] gives [2, 1]."""

    def merge(acc: Column, number: Column) -> Column:
        lengths = acc["lengths"]
        incremented = F.array_append(
            F.slice(lengths, 1, F.size(lengths) - 1), last_element(lengths) + 1
        )
        new_lengths = F.when(number == acc["last"] + 1, incremented).otherwise(
            F.array_append(lengths, 1)
        )
        return F.struct(number.alias("last"), new_lengths.alias("lengths"))

    initial = F.struct(
        F.lit(None).cast("int").alias("last"),
        F.array().cast("array<int>").alias("lengths"),
    )
    return F.aggregate(ascending, initial, merge)["lengths"]


def sorted_distinct(value: Column | str) -> Column:
    """Aggregate the distinct non-null values into an ascending array."""
    return F.sort_array(F.collect_set(value))


def sorted_distinct_with_null(value: Column) -> Column:
    """Aggregate the distinct values into an ascending array, with one trailing null if any value is null."""
    non_null_values = sorted_distinct(value)
    return F.when(
        F.bool_or(value.isNull()), F.array_append(non_null_values, None)
    ).otherwise(non_null_values)
