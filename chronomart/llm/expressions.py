"""Row-level column expressions that keep processing time linear in the length of the text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def elements_between(items: Column, first: Column, last: Column) -> Column:
    """Return the elements from index ``first`` through ``last``. Inside a lambda, ``slice`` would copy the whole array."""
    return F.transform(
        F.sequence(first.cast("int"), last.cast("int")), lambda index: items[index]
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which is exact for all bigints."""
    return F.call_function("div", dividend, F.lit(divisor))
