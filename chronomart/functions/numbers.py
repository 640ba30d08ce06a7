"""Arithmetic with explicit handling of zero, null and non-finite input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, treating a denominator of 0 as 1. Nulls propagate."""
    divisor = denominator.cast("double")
    return numerator.cast("double") / F.when(divisor == 0, 1.0).otherwise(divisor)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def exact_money(amount: Column) -> Column:
    """Cast a floating-point amount to a decimal rounded to the nearest cent, or null if it is not finite."""
    return amount.try_cast("decimal(28,2)")
