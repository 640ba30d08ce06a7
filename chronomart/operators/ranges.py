"""Range predicates that prune a scan using the min and max values of another table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def within_range_of(df: DataFrame, column: str) -> Column:
    """Return a predicate that checks whether ``column`` is between its min and max values in ``df``.

    The bounds are computed eagerly, so they are pushed down to a Parquet scan as literals and enable file skipping.
    """
    bounds = df.agg(F.min(column).cast("string"), F.max(column).cast("string")).first()
    return F.col(column).between(
        *(F.lit(bound).cast(df.schema[column].dataType) for bound in bounds)
    )
