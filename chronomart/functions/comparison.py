"""Null-safe comparisons and helpers for combining predicates."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND, returning true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def null_safe_isin(value: Column, choices: Collection[object]) -> Column:
    """Like ``isin``, except that ``None`` in ``choices`` matches null."""
    # Pass dates as strings, since PySpark cannot create a literal from a sentinel date such as 0001-01-01.
    literals = [
        str(choice) if isinstance(choice, date) else choice
        for choice in choices
        if choice is not None
    ]
    is_match = value.isin(literals)
    return is_match | value.isNull() if None in choices else is_match
