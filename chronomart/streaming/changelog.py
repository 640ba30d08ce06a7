"""Exact stream deduplication that handles arbitrarily late data without rewriting earlier rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronomart.operators.dedup import ordering_key
from chronomart.sources.tables import TableSpec
from chronomart.sources.warehouse import Warehouse


class Changelog:
    """Tracks the current row for each key in a versioned table of per-batch changes.

    A row that becomes current is appended with ``sign`` 1. If it supersedes another row, that row is
    retracted by appending it again with ``sign`` -1. Sums over the current rows can therefore be
    computed as signed sums over the changelog, without deduplication.

    Args:
        columns: Schema of the recorded columns, as a DDL string.
        key: Deduplication key columns. The first should be an ID that increases over time.
        order_by: Non-null columns that order the rows of a key; tied rows must be exact duplicates.
        choose: ``min_by`` to keep the first row, ``max_by`` to keep the last.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        columns: str,
        key: Sequence[str],
        order_by: Sequence[str],
        choose: Callable[[Column, Column], Column] = F.min_by,
    ):
        self.table = warehouse.versions(
            TableSpec(name, f"{columns}, sign int", entity=key)
        )
        self.columns = StructType.fromDDL(columns).names
        self.key = list(key)
        self.order_by = order_by
        self.choose = choose

    def record(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the batch's changes, computed against earlier batches only."""
        existing_df = self.table.written_for(batch_df.select(self.key), batch_id - 1)
        candidates_df = batch_df.select(
            *self.columns, F.lit(True).alias("is_new")
        ).unionByName(existing_df.select(*self.columns, F.lit(False).alias("is_new")))
        row = F.struct(*self.columns)
        sort_key = ordering_key(self.order_by)
        before, after = F.col("before"), F.col("after")
        signed_rows = F.array(
            before.withField("sign", F.lit(-1)), after.withField("sign", F.lit(1))
        )
        changes_df = (
            candidates_df.groupBy(*self.key)
            .agg(
                self.choose(row, F.when(~F.col("is_new"), sort_key)).alias("before"),
                self.choose(row, sort_key).alias("after"),
            )
            .filter(~before.eqNullSafe(after))
            .select(F.inline(signed_rows))
            .filter(F.col("sign").isNotNull())
        )
        self.table.append(batch_id, changes_df)
        return self.table.written_by(batch_id)

    def counting_rows(self, changes_df: DataFrame) -> DataFrame:
        """Return the rows of ``changes_df`` that have not been retracted."""
        net_df = changes_df.groupBy(*self.columns).agg(F.sum("sign").alias("sign"))
        return net_df.filter(F.col("sign") > 0).drop("sign")
