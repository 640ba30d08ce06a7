"""Helpers for building small test tables and inspecting stored tables."""

from __future__ import annotations

import inspect
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chronomart.discovery import Job
from chronomart.sources.inputs import SOURCE_SCHEMAS


def arrow_table(schema_ddl: str, rows: Sequence[tuple | dict]) -> pa.Table:
    """Build an Arrow table with the given DDL schema. Columns missing from a dict row are null."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_sources(source_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write each list of rows to Parquet as the named source table and return the source directory."""
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(SOURCE_SCHEMAS[name], rows), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def writes_to_warehouse(job: Job) -> bool:
    """Return whether the job writes to a warehouse. Report jobs are read-only."""
    return "warehouse_dir" in inspect.signature(
        job
    ).parameters and not job.__module__.endswith(".reports")


def list_data_files(directory: str | Path) -> set[Path]:
    """List the Parquet files under a directory recursively. Every write produces new file names."""
    return set(Path(directory).rglob("*.parquet"))


def stored_tables(warehouse_dir: str | Path) -> dict[str, pa.Table]:
    """Read every table in a warehouse without Spark, keyed by table name."""
    table_dirs = [
        table_dir
        for table_dir in Path(warehouse_dir).glob("[!_]*")
        if list_data_files(table_dir)
    ]
    return {
        table_dir.name: ds.dataset(table_dir, partitioning="hive").to_table()
        for table_dir in table_dirs
    }
