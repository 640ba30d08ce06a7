"""Row deduplication.

These operators use aggregations, so map-side partial aggregation removes duplicates before the
shuffle. Even a hot key with a third of the input sends its reducer at most one row per input task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by the non-null ``order_by`` columns."""
    return _deduplicate_by_key(rows, keys, order_by, F.min_by)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the last row for each key, ordered by the non-null ``order_by`` columns.

    If ``count_as`` is given, add a column of that name with the number of input rows for the key.
    """
    return _deduplicate_by_key(rows, keys, order_by, F.max_by, count_as)


def distinct_by_entity(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop exact duplicates and leave the result partitioned by ``keys``.

    Unlike ``distinct()``, this avoids a second shuffle for downstream per-entity windows and
    aggregations. Intended for tables with one distinct row per entity and period, where the number
    of periods bounds the rows collected per entity regardless of how many duplicates there are.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    grouped_df = rows.groupBy(*keys).agg(
        F.collect_set(F.struct(*value_cols)).alias("_rows")
    )
    return grouped_df.select(*keys, F.inline("_rows"))


def ordering_key(order_by: Sequence[str]) -> Column:
    """Combine the ``order_by`` columns into a single sort key for ``min_by`` and ``max_by``."""
    if not order_by:
        raise ValueError(
            "order_by is required, or the kept row would differ from run to run"
        )
    return F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    count_as: str | None = None,
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    deduplicated_df = rows.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), ordering_key(order_by)).alias("_row"),
        F.count("*").alias("_count"),
    )
    output_cols = [
        F.col(name) if name in keys else F.col(f"_row.{name}") for name in rows.columns
    ]
    return deduplicated_df.select(
        *output_cols, *([F.col("_count").alias(count_as)] if count_as else [])
    )
