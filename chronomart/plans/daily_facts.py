"""Incremental upserts into a fact table partitioned by day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.operators.merge import union_all
from chronomart.operators.ranges import within_range_of
from chronomart.scratch import cached, materialize
from chronomart.sources.tables import PartitionValue, Table


def merge_facts(
    table: Table,
    facts: DataFrame,
    key: str,
    order_by: Sequence[str],
    refresh: bool = False,
    in_place: bool = False,
) -> None:
    """Upsert ``facts``, which must be unique by ``key``, rewriting only the affected day partitions.

    Stored keys are never deleted. A stored row is replaced if the incoming row sorts earlier by the
    ``order_by`` columns or, with ``refresh``, ties with it but has different values. The lookup is limited
    to the incoming key range, so when IDs increase over time, a batch scans roughly its own partitions.
    ``in_place`` assumes that facts never move between days, so only the incoming partitions are searched.

    The source data for stored facts may have expired, so any merge that crashed during its partition swap
    is completed first.
    """
    table.recover()
    if not table.partitions():
        table.rebuild(facts)
        return
    partition_column = table.spec.partition_by
    columns = table.schema.names
    row = F.struct(*columns)
    sort_key = F.struct(*order_by)
    with cached(table.admit(facts.select(columns))) as incoming:
        existing = (
            table.read_partitions(_get_distinct_days(incoming, partition_column))
            if in_place
            else table.read()
        )
        candidates = existing.filter(within_range_of(incoming, key))
        candidates = candidates.select(
            key,
            row.alias("_row"),
            sort_key.alias("_rank"),
            F.col(partition_column).alias("_day"),
        )
        should_replace = sort_key < F.col("_rank")
        if refresh:
            should_replace |= (sort_key == F.col("_rank")) & (row != F.col("_row"))
        # Most facts match no stored row, so the join uses only the columns needed to resolve conflicts.
        conflicts = materialize(
            incoming.join(candidates, key).select(
                key, "_day", should_replace.alias("_wins")
            ),
            "contested-facts",
        )
        resolutions = conflicts.select("_day", "_wins").distinct().collect()
        upserts = incoming
        if not all(is_replaced for _, is_replaced in resolutions):
            upserts = incoming.join(conflicts.filter(~F.col("_wins")), key, "left_anti")
        updated_days = {value for value, is_replaced in resolutions if is_replaced}
        insert_only_days = _get_distinct_days(upserts, partition_column) - updated_days
        unchanged = table.read_partitions(updated_days).join(
            conflicts.filter("_wins"), key, "left_anti"
        )
        merged = union_all(
            [unchanged, table.read_partitions(insert_only_days), upserts]
        )
        table.replace_recoverably([*updated_days, *insert_only_days], merged)


def _get_distinct_days(facts: DataFrame, day: str) -> set[PartitionValue]:
    return {value for (value,) in facts.select(day).distinct().collect()}
