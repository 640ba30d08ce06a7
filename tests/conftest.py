"""Shared fixtures for Spark sessions and source directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chronomart.session import create_local_session
from chronomart.sources.warehouse import Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.building import arrow_table, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        # Disable the optimising JIT compiler: its overhead does not pay off for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = create_local_session(settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark) -> SparkSession:
    """Return a session with a DST time zone and auto-broadcast disabled, so joins shuffle as on large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample data for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and tuple or dict rows."""

    def create_df(
        columns: str, rows: Sequence[tuple | dict], session: SparkSession = spark
    ) -> DataFrame:
        return session.createDataFrame(
            arrow_table(columns, rows), StructType.fromDDL(columns)
        )

    return create_df


@pytest.fixture(scope="session")
def sources(spark, tmp_path_factory) -> Callable[..., str]:
    """Return a factory that creates a source directory from lists of dict rows, keyed by table name."""
    return lambda **tables: write_sources(tmp_path_factory.mktemp("sources"), tables)


@pytest.fixture
def warehouse_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark, warehouse_dir) -> Warehouse:
    return Warehouse(spark, warehouse_dir)
