"""Tests that erasure removes a user from every warehouse data file and later loads do not reintroduce them."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial
from pathlib import Path
from threading import Barrier

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from chronomart.concurrency import run_concurrently
from chronomart.errors import UnfinishedErasure
from chronomart.plans.activity.loads import ALL_USERS, users_cumulative_activity
from chronomart.plans.facts.enrichment import facts_denormalize
from chronomart.plans.logs.retention import facts_outlive_logs
from chronomart.plans.users.erasure import warehouse_erasure
from chronomart.plans.users.history import user_scd2_daily_merge
from chronomart.plans.users.master import user_dimension_upsert
from chronomart.sources.erasing import erase_from_warehouse, open_for_erasure
from chronomart.sources.inputs import read_source
from chronomart.sources.tables import TableSpec
from chronomart.sources.warehouse import USER_COLUMNS, Warehouse
from chronomart.streaming.dimensions import stream_contact_upsert
from chronomart.streaming.facts import stream_facts_from_logs
from chronomart.streaming.sketches import ActiveUserSketches
from tests.building import list_data_files
from tests.comparison import collect_sorted_rows

WRITER_JOBS = [
    partial(users_cumulative_activity, day=date(2024, 3, 2), buckets=2),
    facts_denormalize,
    facts_outlive_logs,
    partial(stream_contact_upsert, deliveries=2),
    partial(stream_facts_from_logs, deliveries=1),
    user_dimension_upsert,
    user_scd2_daily_merge,
]


def make_source_tables(last_day: int) -> dict[str, list[dict]]:
    """Build source tables with daily rows for two users. Log messages are synthetic, and malformed on day 2."""
    rows = [
        (10 * day + user_id, user_id, datetime(2024, 3, day))
        for day in range(1, last_day + 1)
        for user_id in (1, 2)
    ]
    message = '{"ACT":"run","TS":1709251200000}'
    return {
        "user_snapshots": [
            {"user_id": user_id, "snapshot_date": ts.date()} for _, user_id, ts in rows
        ],
        "crm_contacts": [
            {"contact_id": row_id, "user_id": user_id, "updated_at": ts}
            for row_id, user_id, ts in rows
        ],
        "user_events": [
            {
                "event_id": row_id,
                "user_id": user_id,
                "event_type": "login",
                "event_time": ts,
                "received_at": ts,
            }
            for row_id, user_id, ts in rows
        ],
        "raw_logs": [
            {
                "rec_id": row_id,
                "txn_id": row_id,
                "uid": user_id,
                "rcv_ts": ts,
                "msg": message * (ts.day != 2),
            }
            for row_id, user_id, ts in rows
        ],
        "user_deletions": [{"user_id": 1, "requested_at": datetime(2024, 3, 2)}],
        "campaigns": [],
    }


def find_folders_with_user(user_id: int, warehouse_dir: str) -> set[str]:
    """Return the top-level directories in which any file, current or stale, contains a row for this user."""
    return {
        file.relative_to(warehouse_dir).parts[0]
        for file in list_data_files(warehouse_dir)
        for column, values in pq.ParquetFile(file).read().to_pydict().items()
        if column in USER_COLUMNS and user_id in values
    }


def test_erased_user_remains_only_in_suppression_list(
    spark, sources, warehouse, warehouse_dir
):
    def run_writer_jobs(source_dir: str) -> None:
        run_concurrently(
            spark,
            *(partial(job, spark, source_dir, warehouse_dir) for job in WRITER_JOBS),
        )

    source_dir = sources(**make_source_tables(2))
    run_writer_jobs(source_dir)
    assert {
        "_streams",
        "all_users_in_2_buckets",
        "log_quarantine",
        "retained_logs",
    } < find_folders_with_user(1, warehouse_dir)
    other_user_dirs = find_folders_with_user(2, warehouse_dir)

    report_df = warehouse_erasure(
        spark, source_dir, warehouse_dir, date(2024, 3, 2), date(2024, 3, 3)
    )

    assert collect_sorted_rows(report_df)[:2] == [
        ("all_users", 4, 2, 1, 3),
        ("current_contacts", 2, 1, 1, 1),
    ]
    assert find_folders_with_user(1, warehouse_dir) == {"_erasure"}
    assert other_user_dirs < find_folders_with_user(2, warehouse_dir)
    assert (
        warehouse.snapshots(ALL_USERS).snapshots_through(date(2024, 3, 3)).count() == 3
    )

    run_writer_jobs(sources(**make_source_tables(3)))
    assert find_folders_with_user(1, warehouse_dir) == {"_erasure"}
    files_before = list_data_files(warehouse_dir)
    erase_from_warehouse(warehouse, read_source(spark, source_dir, "user_deletions"))
    assert list_data_files(warehouse_dir) == files_before


def test_crashed_erasure_blocks_other_jobs_and_recovers_without_data_loss(
    spark, frame, warehouse, warehouse_dir, monkeypatch
):
    def crash_mid_overwrite():
        for table in (unpartitioned_table, partitioned_table, bucketed_table):
            for file in [
                *list_data_files(table.folder.path),
                *Path(table.folder.path).rglob("_SUCCESS"),
            ]:
                file.unlink(missing_ok=True)
        raise RuntimeError("made to fail")

    schema_ddl = "user_id bigint, day int"
    unpartitioned_table = warehouse.table(TableSpec("whole", schema_ddl))
    partitioned_table = warehouse.snapshots(TableSpec("daily", schema_ddl, "day"))
    bucketed_table = warehouse.snapshots(
        TableSpec("clustered", schema_ddl, "day", entity=["user_id"]), buckets=2
    )
    for table in (unpartitioned_table, partitioned_table, bucketed_table):
        table.rebuild(frame(schema_ddl, [(1, 7), (2, 7)]))
    warehouse.bar(frame("user_id bigint", [(1,)]))

    staging_barrier = Barrier(3, crash_mid_overwrite, timeout=120)
    with monkeypatch.context() as patcher, pytest.raises(RuntimeError):
        for method in ("save", "insertInto"):
            patcher.setattr(
                DataFrameWriter, method, lambda *_, **__: staging_barrier.wait()
            )
        erase_from_warehouse(warehouse, frame("user_id bigint", [(1,)]))
    assert not find_folders_with_user(2, warehouse_dir)
    with pytest.raises(UnfinishedErasure):
        Warehouse(spark, warehouse_dir)

    open_for_erasure(spark, warehouse_dir)
    assert (
        collect_sorted_rows(unpartitioned_table.read())
        == collect_sorted_rows(partitioned_table.snapshot(7))
        == collect_sorted_rows(bucketed_table.snapshot(7))
        == [(2, 7)]
    )
    assert len(Warehouse(spark, warehouse_dir).stored_tables()) == 3


def test_sketches_exclude_erased_users(shuffling_spark, sources, warehouse_dir):
    ts = datetime(2024, 3, 1)
    logins = [
        {
            "event_id": event_id,
            "user_id": user_id,
            "event_type": "login",
            "event_time": ts,
            "received_at": ts,
        }
        for event_id, user_id in enumerate([1] * 300 + [2])
    ]
    source_dir = sources(
        user_events=logins, user_deletions=[{"user_id": 1, "requested_at": ts}]
    )
    warehouse = Warehouse(shuffling_spark, warehouse_dir)
    erase_from_warehouse(
        warehouse, read_source(shuffling_spark, source_dir, "user_deletions")
    )
    job = ActiveUserSketches(warehouse)
    read_source(shuffling_spark, source_dir, "user_events").write.parquet(
        (job.inbox / "from-outside").path
    )
    job.catch_up()
    assert collect_sorted_rows(job.read()) == [(ts.date(), 1)]
