"""Tests that streaming results are unaffected by row order, duplicates and failures."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from chronomart.sources.inputs import SOURCE_SCHEMAS, read_source, source_path
from chronomart.sources.warehouse import Warehouse
from chronomart.streaming import dimensions, facts
from chronomart.streaming.changelog import Changelog
from tests.building import list_data_files, stored_tables
from tests.comparison import collect_sorted_rows

STREAMS = {
    dimensions.CurrentContacts: dimensions.stream_contact_upsert,
    dimensions.UserActivity: dimensions.stream_users_cumulative,
    dimensions.UserVersions: dimensions.stream_user_scd2,
    dimensions.PlayerTotals: dimensions.stream_player_vertices,
    facts.ActionFacts: facts.stream_facts_from_logs,
    facts.HourlyMetrics: facts.stream_hourly_metrics,
    facts.NotificationClicks: facts.stream_notification_clicks,
}


def fail_after(func):
    def wrapper(*args):
        func(*args)
        raise RuntimeError("made to fail")

    return wrapper


@pytest.fixture(scope="module")
def rough_runs(spark, awkward_dir, tmp_path_factory):
    """Run each stream on out-of-order, overlapping deliveries, restarting it after a pre-commit failure."""

    def run(stream_cls, warehouse_path):
        job = stream_cls(Warehouse(spark, warehouse_path))
        source_df = read_source(spark, awkward_dir, job.source)
        bucket = F.pmod(F.xxhash64(*source_df.columns), F.lit(4))
        job.deliver("first", source_df.filter(bucket.isin(0, 1)))
        job.catch_up()
        job.deliver("second", source_df.filter(bucket.isin(1, 2, 3)))
        job.merge = fail_after(job.merge)
        with pytest.raises(StreamingQueryException, match="made to fail"):
            job.catch_up()
        restarted_job = stream_cls(Warehouse(spark, warehouse_path))
        restarted_job.catch_up()
        return restarted_job.read().toArrow()

    with ThreadPoolExecutor(len(STREAMS)) as pool:
        yield {
            stream_cls: pool.submit(
                run, stream_cls, str(tmp_path_factory.mktemp("stream"))
            )
            for stream_cls in STREAMS
        }


@pytest.fixture(scope="module")
def runs_in_place(spark, awkward_dir, tmp_path_factory):
    """Run each stream on a multi-file table before and after an append, providing its result and inbox files."""

    def run(stream_cls, base_dir):
        warehouse = Warehouse(spark, f"{base_dir}/warehouse")
        source = stream_cls(warehouse).source
        source_df = read_source(spark, awkward_dir, source)
        for bucket, n_files in ((0, 2), (1, 1)):
            bucket_df = source_df.filter(
                F.pmod(F.xxhash64(*source_df.columns), F.lit(2)) == bucket
            )
            bucket_df.repartition(n_files).write.parquet(
                source_path(base_dir, source), mode="append"
            )
            result = stream_cls(warehouse).replay(base_dir, deliveries=1)
        return result.toArrow(), list_data_files(stream_cls(warehouse).inbox.path)

    with ThreadPoolExecutor(len(STREAMS)) as pool:
        yield {
            stream_cls: pool.submit(
                run, stream_cls, str(tmp_path_factory.mktemp("in-place"))
            )
            for stream_cls in STREAMS
        }


def test_partitioned_source_is_read_once_in_batches_excluding_blocked_users(
    warehouse, frame, tmp_path
):
    days = [date(2024, 1, day) for day in range(1, 7)]
    snapshots = [
        {"user_id": user, "snapshot_date": day} for user in (1, 2) for day in days
    ]
    snapshots_df = frame(SOURCE_SCHEMAS["user_snapshots"], snapshots).coalesce(1)
    snapshots_df.write.parquet(
        source_path(tmp_path, "user_snapshots"), partitionBy="snapshot_date"
    )
    warehouse.bar(frame("user_id bigint", [(2,)]))
    job = dimensions.UserVersions(warehouse)
    batches = []
    job.merge = lambda batch_df, _: batches.append(
        collect_sorted_rows(batch_df.select("user_id", "snapshot_date"))
    )
    for _ in range(2):
        job.replay(str(tmp_path), deliveries=3)
    assert len(batches) >= 3
    assert sorted(row for rows in batches for row in rows) == [(1, day) for day in days]


@pytest.fixture
def batch(frame):
    def make_batch(*events):
        columns = ("event_id", "event_type", "event_time", "received_at")
        rows = [{"notification_id": 1, **dict(zip(columns, event))} for event in events]
        return frame(SOURCE_SCHEMAS["user_events"], rows)

    return make_batch


def test_event_moved_to_another_day_is_reaggregated_despite_failure_between_writes(
    warehouse, batch
):
    job = facts.HourlyMetrics(warehouse)
    day1, day2, day3 = (datetime(2024, 1, day) for day in (1, 2, 3))
    job.merge(batch((1, "login", day2, day3), (2, "login", day3, day3)), 0)
    files_before = list_data_files(job.metrics.folder.path)
    earlier_delivery = batch((1, "login", day1, day1))

    job.log.record = fail_after(job.log.record)
    with pytest.raises(RuntimeError, match="made to fail"):
        job.merge(earlier_delivery, 1)
    facts.HourlyMetrics(warehouse).merge(earlier_delivery, 1)

    assert collect_sorted_rows(job.read()) == [
        (day1, "login", 1, 0),
        (day3, "login", 1, 0),
    ]
    assert files_before and files_before < list_data_files(job.metrics.folder.path)


def test_late_fact_is_appended_without_rewriting_partition(warehouse, frame):
    job = facts.ActionFacts(warehouse)
    # Synthetic log record.
    log_row = {
        "rcv_ts": datetime(2024, 2, 1),
        "uid": 1,
        "msg": '{"ACT":"run","TS":1704067200000}',
    }
    job.merge(
        frame(SOURCE_SCHEMAS["raw_logs"], [log_row | {"rec_id": 1, "txn_id": 1}]), 0
    )
    files_before = list_data_files(job.facts.folder.path)
    job.merge(
        frame(SOURCE_SCHEMAS["raw_logs"], [log_row | {"rec_id": 2, "txn_id": 2}]), 1
    )
    assert collect_sorted_rows(job.read().select("action_id")) == [(1,), (2,)]
    assert files_before and files_before < list_data_files(
        f"{job.facts.folder.path}/occurred_on=2024-01-01"
    )


def test_click_match_across_midnight_is_found_and_can_be_retracted(warehouse, batch):
    job = facts.NotificationClicks(warehouse)
    sent_at = datetime(2024, 1, 1, 23, 58)
    clicked_at = datetime(2024, 1, 2, 0, 3)
    late_received_at = datetime(2024, 6, 1)
    job.merge(batch((2, "click", clicked_at, late_received_at)), 0)
    job.merge(batch((1, "sent", sent_at, late_received_at)), 1)
    assert collect_sorted_rows(
        job.read().select("sent_event_id", "click_event_id")
    ) == [(1, 2)]
    job.merge(batch((2, "click", None, clicked_at)), 2)
    assert job.read().isEmpty()


def test_sent_event_moved_to_another_notification_keeps_new_match(warehouse, batch):
    job = facts.NotificationClicks(warehouse)
    other_notification = {"notification_id": F.lit(2).cast("bigint")}
    sent_at = datetime(2024, 1, 1, 12)
    clicked_at = datetime(2024, 1, 1, 12, 1)
    late_received_at = datetime(2024, 6, 1)
    job.merge(
        batch(
            (1, "sent", sent_at, late_received_at),
            (2, "click", clicked_at, late_received_at),
        ),
        0,
    )
    job.merge(
        batch(
            (1, "sent", sent_at, sent_at), (3, "click", clicked_at, clicked_at)
        ).withColumns(other_notification),
        1,
    )
    job.merge(batch((2, "login", clicked_at, clicked_at)), 2)
    assert collect_sorted_rows(
        job.read().select("sent_event_id", "click_event_id")
    ) == [(1, 3)]


def test_rows_written_per_batch_stay_constant_except_for_compaction(
    warehouse, warehouse_dir, frame
):
    job = dimensions.PlayerTotals(warehouse)
    for game_id in range(10):
        base_row = {"game_id": game_id, "pts": 2.0, "loaded_at": datetime(2024, 1, 1)}
        rows = [base_row | {"player_id": player_id} for player_id in (0, game_id + 1)]
        job.merge(frame(SOURCE_SCHEMAS["game_details"], rows), game_id)
    assert collect_sorted_rows(job.read())[:2] == [
        (0, None, 10, 20, 2),
        (1, None, 1, 2, 2),
    ]
    for table in stored_tables(warehouse_dir).values():
        assert {
            row_count
            for part, row_count in Counter(table["part"].to_pylist()).items()
            if part != 7
        } == {2}


def test_batch_appends_only_changes_to_changelog(warehouse, batch):
    changelog = Changelog(
        warehouse,
        "changes",
        SOURCE_SCHEMAS["user_events"],
        ["event_id"],
        ["received_at"],
    )
    early = datetime(2024, 1, 1)
    late = datetime(2024, 1, 9)
    changelog.record(batch((1, "kept", None, early), (2, "displaced", None, late)), 0)
    files_before = list_data_files(changelog.table.folder.path)
    duplicates = [(1, "kept", None, early), (1, "retry", None, late)]
    changes = changelog.record(
        batch(*duplicates, (2, "earlier", None, early), (3, "new", None, late)), 1
    )
    assert collect_sorted_rows(changes.select("event_type", "sign")) == [
        ("displaced", -1),
        ("earlier", 1),
        ("new", 1),
    ]
    assert files_before < list_data_files(changelog.table.folder.path)


def test_replay_runs_multiple_batches_and_rerun_is_noop(warehouse, awkward_dir):
    job = dimensions.CurrentContacts(warehouse)
    batch_sizes = {}
    job.merge = lambda batch_df, batch_id: batch_sizes.update(
        {batch_id: batch_df.count()}
    )
    for _ in range(2):
        job.replay(awkward_dir, deliveries=3)
    assert list(batch_sizes) == [0, 1, 2]
    assert (
        sum(batch_sizes.values())
        == read_source(warehouse.spark, awkward_dir, "crm_contacts").count()
    )
