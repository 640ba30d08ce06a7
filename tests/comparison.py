"""Helpers for comparing Spark results with each other and with reference SQL run in DuckDB."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from chronomart.sources.inputs import SOURCE_SCHEMAS


def run_sql(sql: str, source_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the source tables in ``source_dir``."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            path = Path(source_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return in_order(tuple(row) for row in df.collect())


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows sorted with nulls first."""
    return sorted(rows, key=_sort_key)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column order, types and rows match, ignoring row order."""
    assert _schema_string(actual) == _schema_string(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected)
    ):
        assert _floats_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _schema_string(table: pa.Table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    columns = []
    # Put double columns last so that floating-point error does not determine the row order.
    for field in sorted(
        table.schema, key=lambda field: pa.types.is_float64(field.type)
    ):
        values = table[field.name].to_pylist()
        if field.name == "properties":
            values = [sorted(json.loads(text).items()) for text in values]
        elif pa.types.is_map(field.type):
            values = [sorted(entries) for entries in values]
        columns.append([_to_hashable(value) for value in values])
    return in_order(zip(*columns))


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, tuple(map(_sort_key, value))
    return (0,) if value is None else (1, value)


def _floats_close(got, wanted) -> bool:
    if got == wanted:
        return True
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_floats_close, got, wanted))
    both_floats = isinstance(got, float) and isinstance(wanted, float)
    return both_floats and math.isclose(got, wanted, rel_tol=1e-9)
