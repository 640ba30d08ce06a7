"""Compare storage layouts by writing the same data in each and measuring its size."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.concurrency import run_concurrently
from chronomart.operators.merge import union_all
from chronomart.sources.tables import TableSpec
from chronomart.sources.warehouse import Warehouse


def compare_layouts(
    warehouse: Warehouse, layouts: Mapping[str, tuple[TableSpec, DataFrame]]
) -> DataFrame:
    """Write each layout and return its row, file and byte counts, plus its size relative to the smallest."""

    def write_and_measure(layout: str) -> DataFrame:
        spec, df = layouts[layout]
        table = warehouse.table(spec)
        table.rebuild(df)
        return table.footprint().select(F.lit(layout).alias("layout"), "*")

    sizes = union_all(
        run_concurrently(
            warehouse.spark, *(partial(write_and_measure, layout) for layout in layouts)
        )
    )
    min_bytes = sizes.select(F.min("stored_bytes")).scalar()
    return sizes.withColumn("times_smallest", F.try_divide("stored_bytes", min_bytes))
