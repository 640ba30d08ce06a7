"""Data checks that stand in for the constraints of a database and the sensors of a scheduler."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.errors import ConstraintViolation
from chronomart.functions.comparison import any_of
from chronomart.operators.calendar import Period, period_series

# How many offending rows an error message shows.
EXAMPLES_SHOWN = 3


def key_violations(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The key values that hold a null or repeat, with their ``violation`` and ``row_count``."""
    violation = F.when(_has_null(key), "null_key").when(
        F.col("row_count") > 1, "duplicate"
    )
    return (
        rows.groupBy(*key)
        .agg(F.count("*").alias("row_count"))
        .select(*key, violation.alias("violation"), "row_count")
        .filter(F.col("violation").isNotNull())
    )


def enum_violations(rows: DataFrame, labels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Count each non-null ``bad_value`` outside the labels of its ``column_name``, in one scan."""
    strays = [
        F.when(_is_stray(name, labels), F.col(name)).alias(name) for name in labels
    ]
    return (
        rows.filter(any_of(_is_stray(name, labels) for name in labels))
        .select(*strays)
        .unpivot([], list(labels), "column_name", "bad_value")
        .filter(F.col("bad_value").isNotNull())
        .groupBy("column_name", "bad_value")
        .agg(F.count("*").alias("row_count"))
    )


def enforce_constraints(
    rows: DataFrame,
    table: str,
    key: Sequence[str],
    required: Sequence[str],
    labels: Mapping[str, Sequence[str]],
) -> None:
    """Raise :class:`ConstraintViolation` if a key, a required column or a label is wrong.

    All rules are checked in one pass.
    """
    broken = {f"null in {name}": F.bool_or(F.col(name).isNull()) for name in required}
    broken |= {
        f"unknown label in {name}": F.bool_or(_is_stray(name, labels))
        for name in labels
    }
    if key:
        broken |= {"null in key": _has_null(key), "repeated key": F.count("*") > 1}
    problem = F.coalesce(*(F.when(test, rule) for rule, test in broken.items()))
    problems = rows.groupBy(*key).agg(problem.alias("problem")).dropna(subset="problem")
    require_none(problems, f"{table} breaks its constraints")


def require_none(offenders: DataFrame, message: str) -> None:
    """Raise :class:`ConstraintViolation`, with a few examples, unless ``offenders`` is empty."""
    examples = offenders.orderBy(*offenders.columns).take(EXAMPLES_SHOWN)
    if examples:
        raise ConstraintViolation(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def partition_status(
    rows: DataFrame,
    period: str,
    key: str,
    first: Period,
    last: Period,
    min_share: float,
) -> DataFrame:
    """Per period in ``first..last``, its distinct ``key_count`` and a ``status``.

    A period is ``missing`` without any key, ``underfilled`` with less than ``min_share`` of the
    fullest period's keys, and otherwise ``ready``.
    """
    counts = (
        rows.filter(F.col(period).between(first, last))
        .groupBy(period)
        .agg(F.count_distinct(key).alias("key_count"))
    )
    count = F.col("key_count")
    fullest = counts.select(F.max(count)).scalar()
    status = F.when(count == 0, "missing").when(
        count < fullest * min_share, "underfilled"
    )
    return (
        period_series(rows.sparkSession, first, last, period)
        .join(counts, period, "left")
        .fillna(0, "key_count")
        .withColumn("status", status.otherwise("ready"))
    )


def table_diff(
    left: DataFrame, right: DataFrame, names: tuple[str, str] = ("left", "right")
) -> DataFrame:
    """The rows that one version of a table has more often than the other; empty if they agree.

    ``version`` names the side that has them. Null equals null. One signed count replaces an
    ``exceptAll`` in each direction, which would read and shuffle both tables twice.
    """
    surplus = F.col("_surplus")
    return (
        left.withColumn("_surplus", F.lit(1))
        .unionByName(right.withColumn("_surplus", F.lit(-1)))
        .groupBy(*left.columns)
        .agg(F.sum(surplus).alias("_surplus"))
        .filter(surplus != 0)
        .select(
            F.when(surplus > 0, names[0]).otherwise(names[1]).alias("version"),
            *left.columns,
            F.abs(surplus).alias("surplus_rows"),
        )
    )


def _has_null(columns: Sequence[str]) -> Column:
    return any_of(F.col(name).isNull() for name in columns)


def _is_stray(name: str, labels: Mapping[str, Sequence[str]]) -> Column:
    return ~F.col(name).isin(*labels[name])
