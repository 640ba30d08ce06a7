"""Expose source and warehouse tables as SQL views."""

from __future__ import annotations

from pyspark.sql import SparkSession

from chronomart.sources.entity_tables import LAYOUT_METADATA, EntityTable
from chronomart.sources.folders import Folder
from chronomart.sources.inputs import SOURCE_SCHEMAS, read_source
from chronomart.sources.tables import TableSpec
from chronomart.sources.warehouse import Warehouse


def register_views(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> None:
    """Register each existing table as a temporary view with the same name."""
    for table_name in SOURCE_SCHEMAS:
        if (Folder(spark, source_dir) / f"{table_name}.parquet").exists():
            read_source(spark, source_dir, table_name).createOrReplaceTempView(
                table_name
            )
    if warehouse_dir:
        for table_name, (folder, _) in (
            Warehouse(spark, warehouse_dir).stored_tables().items()
        ):
            layout = folder.note(LAYOUT_METADATA)
            if df := (
                EntityTable(folder, TableSpec(**layout)).read()
                if layout
                else folder.read_parquet()
            ):
                df.createOrReplaceTempView(table_name)
