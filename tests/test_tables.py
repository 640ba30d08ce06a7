from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from chronomart.errors import (
    ConstraintViolation,
    LoadError,
    MissingSnapshot,
    NotAWarehouse,
)
from chronomart.scratch import materialize, get_shared_folder
from chronomart.sources.entity_tables import get_live_parts
from chronomart.sources.tables import TableSpec
from chronomart.sources.views import register_views
from chronomart.sources.warehouse import Warehouse
from tests.building import list_data_files, stored_tables
from tests.comparison import collect_sorted_rows

SCHEMA = "id int, label string, day int"
BASE_SPEC = TableSpec("things", SCHEMA, partition_by="day")
CONSTRAINED_SPEC = replace(
    BASE_SPEC, key=["id", "day"], required=["label"], labels={"label": ["a", "b"]}
)


def test_new_table_is_empty_with_declared_schema(warehouse):
    df = warehouse.table(BASE_SPEC).read()
    assert df.dtypes == [("id", "int"), ("label", "string"), ("day", "int")]
    assert df.isEmpty()


def test_rejects_non_empty_folder_that_is_not_a_warehouse(spark, tmp_path):
    (tmp_path / "things").mkdir()
    with pytest.raises(NotAWarehouse):
        Warehouse(spark, str(tmp_path))


def test_columns_are_resolved_by_name(warehouse, frame):
    table = warehouse.table(BASE_SPEC)
    table.rebuild(
        frame("day bigint, extra int, label string, id int", [(5, 0, "a", 1)])
    )
    assert collect_sorted_rows(table.read()) == [(1, "a", 5)]


def test_rebuild_drops_old_partitions_even_in_dynamic_overwrite_mode(
    spark, warehouse_dir, frame
):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table = Warehouse(session, warehouse_dir).table(BASE_SPEC)
    for day in (1, 2):
        table.rebuild(frame(SCHEMA, [(1, "a", day)], session))
    assert table.partitions() == [2]


def test_replace_partitions_clears_empty_targets_and_preserves_other_partitions(
    warehouse, frame
):
    table = warehouse.table(BASE_SPEC)
    table.rebuild(
        frame(SCHEMA, [(1, "a", 1), (2, "a", 2), (3, "a", 3), (4, "a", None)])
    )
    original_files = list_data_files(f"{table.folder.path}/day=1")
    table.replace_partitions(
        [2, 3, None, 7], table.read().filter("id = 2").withColumn("label", F.lit("b"))
    )
    assert collect_sorted_rows(table.read()) == [(1, "a", 1), (2, "b", 2)]
    assert list_data_files(f"{table.folder.path}/day=1") == original_files


def test_replace_partitions_rejects_rows_outside_target_partitions(warehouse, frame):
    table = warehouse.table(BASE_SPEC)
    table.rebuild(frame(SCHEMA, [(1, "a", 1), (2, "a", 2)]))
    with pytest.raises(SparkRuntimeException, match="outside the partitions"):
        table.replace_partitions([2], table.read().withColumn("label", F.lit("b")))
    assert collect_sorted_rows(table.read()) == [(1, "a", 1), (2, "a", 2)]


def test_sentinel_dates_are_valid_partition_values(warehouse, frame):
    table = warehouse.table(TableSpec("dated", "id int, day date", partition_by="day"))
    table.replace_partitions(
        [date.min, date.max], frame("id int, day date", [(1, date.min), (2, date.max)])
    )
    assert collect_sorted_rows(table.read_partitions([date.min])) == [(1, date.min)]


def test_rejects_path_traversal_in_partition_value(warehouse, frame):
    table = warehouse.snapshots(replace(BASE_SPEC, partition_by="label"))
    with pytest.raises(ValueError, match="cannot name a partition"):
        table.store("a/../..", frame(SCHEMA, []))


@pytest.mark.parametrize(
    ("row", "problem"),
    [
        ((1, "b", 1), "repeated key"),
        ((None, "a", 1), "null in key"),
        ((2, None, 1), "null in label"),
        ((2, "A", 1), "unknown label in label"),
    ],
)
def test_constraint_violation_leaves_table_unchanged(warehouse, frame, row, problem):
    table = warehouse.snapshots(CONSTRAINED_SPEC)
    table.store(1, frame(SCHEMA, [(9, "a", 1)]))
    original_files = list_data_files(table.folder.path)
    invalid_df = frame(SCHEMA, [(1, "a", 1), row])
    for write in (
        table.rebuild,
        lambda df: table.store(1, df),
        lambda df: table.replace_partitions([1], df),
    ):
        with pytest.raises(ConstraintViolation, match=problem):
            write(invalid_df)
    assert list_data_files(table.folder.path) == original_files


def test_small_constrained_table_writes_one_file_regardless_of_shuffle_partitions(
    spark, warehouse_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "300")
    table = Warehouse(session, warehouse_dir).table(
        TableSpec("numbers", "id bigint", key=["id"])
    )
    table.rebuild(
        session.range(1000).select((F.col("id") % 500).alias("id")).distinct()
    )
    assert len(list_data_files(warehouse_dir)) == 1


def test_snapshot_without_success_marker_is_treated_as_missing(warehouse, frame):
    table = warehouse.snapshots(BASE_SPEC)
    table.rebuild(frame(SCHEMA, [(1, "a", 1), (1, "a", 2)]))
    assert table.latest_period() == 2
    Path(table.folder.path, "day=2", "_SUCCESS").unlink()
    assert table.latest_period() == 1
    with pytest.raises(MissingSnapshot):
        table.snapshot(2)


def test_bucketing_is_preserved_across_all_write_methods(warehouse, frame):
    spec = replace(CONSTRAINED_SPEC, entity=["id"])
    warehouse.snapshots(spec, buckets=2).store(9, frame(SCHEMA, [(1, "a", 9)]))
    table = warehouse.snapshots(spec)
    table.rebuild(frame(SCHEMA, [(n, "a", day) for n in range(6) for day in (1, 2, 3)]))
    table.replace_partitions([2, 3], table.snapshot(2).filter("id < 4"))
    assert sorted(table.partitions()) == [1, 2, 3]
    assert [table.snapshot(day).groupBy("id").count().count() for day in (1, 2, 3)] == [
        6,
        4,
        0,
    ]
    with pytest.raises(LoadError, match="not in 5 buckets"):
        warehouse.snapshots(spec, buckets=5)


def test_snapshots_through_raises_on_missing_period(warehouse, frame):
    table = warehouse.snapshots(BASE_SPEC)
    table.rebuild(frame(SCHEMA, [(1, "a", 1), (1, "a", 3)]))
    with pytest.raises(MissingSnapshot, match="2 is not stored"):
        table.snapshots_through(3)


def test_merge_writes_only_affected_entities_and_preserves_data_on_failure(
    spark, warehouse, warehouse_dir
):
    table = warehouse.entities(
        TableSpec("state", "id bigint, value bigint", entity=["id"])
    )
    table.put(0, spark.range(100).withColumn("value", F.lit(0)))
    for version in range(1, 11):
        table.merge(
            version,
            spark.range(version, version + 2),
            lambda df: df.withColumn("value", df.value + 1),
        )
    table.put(11, table.read().limit(0), cleared=spark.range(12, 100))
    expected = [
        (0, 0),
        (1, 1),
        *((entity_id, 2) for entity_id in range(2, 11)),
        (11, 1),
    ]
    with pytest.raises(SparkRuntimeException, match="made to fail"):
        table.merge(
            12,
            spark.range(5),
            lambda df: df.withColumn("value", F.raise_error("made to fail")),
        )

    register_views(spark, "no-sources", warehouse_dir)
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table("state"))
        == expected
    )
    rows_per_part = Counter(stored_tables(warehouse_dir)["state"]["part"].to_pylist())
    assert [rows_per_part[part] for part in range(11)] == [
        100,
        2,
        2,
        2,
        2,
        2,
        2,
        100,
        2,
        2,
        2,
    ]


def test_live_part_count_stays_small_as_versions_grow():
    assert get_live_parts(73) == [73, 72, 71, 63]
    assert max(len(get_live_parts(version)) for version in range(4096)) == 28


def test_footprint_reports_row_count_file_count_and_size(spark, warehouse):
    table = warehouse.table(TableSpec("numbers", "id bigint"))
    table.rebuild(spark.range(0, 1000, numPartitions=3))
    total_bytes = sum(
        file.stat().st_size for file in list_data_files(table.folder.path)
    )
    assert collect_sorted_rows(table.footprint()) == [(1000, 3, total_bytes)]


def test_materialize_writes_to_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    assert all(
        folder in file for file in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))
