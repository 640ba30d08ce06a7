"""Tests for which partitions and files the fact, user and listing loads write."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chronomart.errors import MissingInput
from chronomart.plans.facts.business_metrics import warehouse_metrics_run
from chronomart.plans.facts.campaigns import bounded_window_metrics
from chronomart.plans.facts.lateness import DAILY_METRICS, late_facts_restatement
from chronomart.plans.facts.loads import facts_partition_overwrite
from chronomart.plans.facts.reduced import user_monthly_metric_arrays
from chronomart.plans.listings.layouts import (
    listing_layout_sizes,
    listing_nights_sorted_write,
)
from chronomart.plans.logs.loads import QUARANTINE, facts_from_logs
from chronomart.plans.users.erasure import user_erasure
from chronomart.plans.users.snapshots import (
    user_history_layout_sizes,
    user_monthly_snapshots,
)
from tests.building import list_data_files, stored_tables
from tests.comparison import assert_same_table, collect_sorted_rows


def purchase(event_id, day, received=None):
    return {
        "event_id": event_id,
        "user_id": 1,
        "event_type": "purchase",
        "event_time": datetime(2024, 2, day),
        "received_at": datetime(2024, 2, received or day, 1),
        "amount_cents": 100,
    }


def make_dump_row(user, month, day, **attributes):
    return {"user_id": user, "snapshot_date": date(2024, month, day), **attributes}


def test_reload_clears_partition_with_no_remaining_events(
    spark, sources, warehouse_dir
):
    facts_partition_overwrite(
        spark, sources(user_events=[purchase(1, 11), purchase(2, 13)]), warehouse_dir
    )
    out_of_window_files = list_data_files(
        f"{warehouse_dir}/event_facts/event_date=2024-02-11"
    )
    daily_counts = facts_partition_overwrite(
        spark, sources(user_events=[purchase(2, 14), purchase(3, 11)]), warehouse_dir
    )
    assert collect_sorted_rows(daily_counts.select("event_date", "event_count")) == [
        (date(2024, 2, 11), 1),
        (date(2024, 2, 14), 1),
    ]
    assert out_of_window_files and out_of_window_files < list_data_files(warehouse_dir)


@pytest.mark.parametrize("bound", ["start", "end"])
def test_metrics_reject_unbounded_window(spark, sources, bound):
    with pytest.raises(ValueError, match="both its start and its end"):
        bounded_window_metrics(spark, sources(user_events=[]), **{bound: None})


def test_only_days_with_late_events_are_restated(
    spark, sources, warehouse, warehouse_dir
):
    on_time_events = [purchase(1, 1), purchase(2, 2)]
    assert late_facts_restatement(
        spark, sources(user_events=on_time_events), warehouse_dir
    ).isEmpty()
    first_day_files = list_data_files(
        f"{warehouse_dir}/daily_event_metrics/event_date=2024-02-01"
    )
    late_retry = purchase(1, 1, received=9)
    late_event = purchase(3, 2, received=9)
    new_day_event = purchase(4, 9)
    late_facts_restatement(
        spark,
        sources(user_events=[*on_time_events, late_retry, late_event, new_day_event]),
        warehouse_dir,
    )
    metrics = warehouse.table(DAILY_METRICS).read().select("event_date", "events")
    assert collect_sorted_rows(metrics) == [
        (date(2024, 2, 1), 1),
        (date(2024, 2, 2), 2),
        (date(2024, 2, 9), 1),
    ]
    assert first_day_files and first_day_files < list_data_files(warehouse_dir)


def test_restatement_can_be_limited_to_window(spark, sources):
    source_dir = sources(
        user_events=[purchase(1, 1, received=9), purchase(2, 2, received=9)]
    )
    restated = late_facts_restatement(
        spark, source_dir, start=date(2024, 2, 2), end=date(2024, 2, 3)
    )
    assert collect_sorted_rows(restated) == [(date(2024, 2, 2), "purchase", 0, 1, 0, 1)]


def test_monthly_array_load_preserves_days_outside_window(
    spark, sources, warehouse_dir
):
    other_user_event = {**purchase(9, 2), "user_id": 2}
    user_monthly_metric_arrays(
        spark,
        sources(user_events=[purchase(1, 1), purchase(2, 2), other_user_event]),
        warehouse_dir,
    )
    corrected_source_dir = sources(
        user_events=[purchase(2, 3), purchase(3, 3), purchase(4, 4)]
    )
    monthly_metrics = user_monthly_metric_arrays(
        spark, corrected_source_dir, warehouse_dir, date(2024, 2, 2), date(2024, 2, 4)
    )
    assert collect_sorted_rows(monthly_metrics) == [
        (1, date(2024, 2, 1), [1, 0, 2] + [0] * 26, [100, 0, 200] + [0] * 26)
    ]


def test_invalid_logs_are_quarantined_without_dropping_valid_retry(
    spark, sources, warehouse, warehouse_dir
):
    # Synthetic messages; the first two are invalid.
    messages = [
        '{"ACT":"run"',
        '{"ACT":"run","TS":0}',
        '{"ACT":" RUN","TS":"1704067200500","QTY":"-7"}',
    ]
    logs = [
        {
            "rec_id": rec_id,
            "rcv_ts": datetime(2024, 1, 2),
            "txn_id": 1,
            "uid": 1,
            "msg": message,
        }
        for rec_id, message in enumerate(messages)
    ]
    facts = facts_from_logs(spark, sources(raw_logs=logs), warehouse_dir).select(
        "action", "occurred_at", "quantity"
    )
    assert collect_sorted_rows(facts) == [
        ("run", datetime(2024, 1, 1, 0, 0, 0, 500_000), -7)
    ]
    assert list_data_files(f"{warehouse_dir}/action_facts/occurred_on=2024-01-01")
    quarantined = warehouse.table(QUARANTINE).read().select("rec_id", "msg", "reason")
    assert collect_sorted_rows(quarantined) == [
        (0, messages[0], "malformed"),
        (1, messages[1], "bad_time"),
    ]


def test_metrics_run_resumes_from_incomplete_stage(spark, sources, warehouse_dir):
    source_dir = sources(
        user_snapshots=[make_dump_row(1, 2, 5), make_dump_row(2, 2, 5)],
        user_events=[purchase(1, 5)],
    )
    first_result = collect_sorted_rows(
        warehouse_metrics_run(
            spark, source_dir, warehouse_dir, date(2024, 2, 5), require_inputs=True
        )
    )
    segment_files, metric_files = (
        list_data_files(f"{warehouse_dir}/{table}")
        for table in ("user_segments", "business_metrics")
    )
    Path(warehouse_dir, "revenue_cube", "run_date=2024-02-05", "_SUCCESS").unlink()
    assert (
        collect_sorted_rows(
            warehouse_metrics_run(spark, source_dir, warehouse_dir, date(2024, 2, 5))
        )
        == first_result
    )
    assert first_result[-1] == (2, None, None, 2, 1, 1, 100, 50.0)
    assert segment_files < list_data_files(warehouse_dir)
    assert not metric_files & list_data_files(warehouse_dir)


def test_metrics_run_recomputes_when_input_or_window_changes(
    spark, sources, warehouse_dir
):
    def run_metrics(purchase_days, start_day=1):
        source_dir = sources(
            user_snapshots=[make_dump_row(1, 2, 5)],
            user_events=[purchase(day, day) for day in purchase_days],
        )
        return warehouse_metrics_run(
            spark, source_dir, warehouse_dir, date(2024, 2, 5), date(2024, 2, start_day)
        ).first()

    assert run_metrics([3]).revenue_cents == 100
    assert run_metrics([3, 4, 5]).revenue_cents == 300
    assert run_metrics([3, 4, 5], start_day=4).revenue_cents == 200


def test_metrics_run_reports_missing_input_for_run_date(spark, sources, caplog):
    source_dir = sources(
        user_snapshots=[make_dump_row(1, 2, 4)], user_events=[purchase(1, 5)]
    )
    with pytest.raises(MissingInput, match="user_snapshots"):
        warehouse_metrics_run(
            spark, source_dir, run_date=date(2024, 2, 5), require_inputs=True
        )
    assert (
        warehouse_metrics_run(spark, source_dir, run_date=date(2024, 2, 5)).count() == 3
    )
    assert "user_snapshots has no rows for 2024-02-05" in caplog.text


def test_monthly_snapshot_load_overwrites_only_requested_month(
    spark, sources, warehouse_dir
):
    user_monthly_snapshots(
        spark,
        sources(user_snapshots=[make_dump_row(1, 1, 31), make_dump_row(1, 2, 5)]),
        warehouse_dir,
    )
    next_source_dir = sources(
        user_snapshots=[make_dump_row(2, 1, 31), make_dump_row(2, 2, 6)]
    )
    snapshots = user_monthly_snapshots(
        spark, next_source_dir, warehouse_dir, months=[date(2024, 2, 20)]
    )
    assert collect_sorted_rows(snapshots.select("snapshot_month", "user_id")) == [
        (date(2024, 1, 1), 1),
        (date(2024, 2, 1), 2),
    ]


def test_erasure_removes_user_from_all_data_files(spark, sources, warehouse_dir):
    noon = datetime(2024, 1, 1, 12)
    source_dir = sources(
        user_snapshots=[
            make_dump_row(1, 1, 1),
            make_dump_row(2, 1, 1),
            make_dump_row(2, 1, 1),
            make_dump_row(1, 1, 2),
            make_dump_row(2, 1, 3),
        ],
        crm_contacts=[
            {"contact_id": n, "user_id": user, "updated_at": noon}
            for n, user in enumerate([1, None])
        ],
        user_deletions=[{"user_id": user, "requested_at": noon} for user in (1, 1, 99)],
    )
    report = user_erasure(spark, source_dir, warehouse_dir)
    assert [row[2:] for row in collect_sorted_rows(report)] == [
        (2, 1, 1, 1),
        (3, 1, 2, 1),
        (1, 1, 0, 1),
        (1, 0, 1, 0),
    ]
    remaining_user_ids = {
        name: table["user_id"].to_pylist()
        for name, table in stored_tables(warehouse_dir).items()
    }
    assert remaining_user_ids == {"user_snapshots": [2, 2, 2], "crm_contacts": [None]}

    files_before = list_data_files(warehouse_dir)
    assert (
        user_erasure(spark, source_dir, warehouse_dir)
        .filter("rows_erased > 0")
        .isEmpty()
    )
    assert list_data_files(warehouse_dir) == files_before


def test_each_listing_is_written_to_single_sorted_file(spark, data_dir, warehouse_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "100")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    listing_nights_sorted_write(session, str(data_dir / "sf0.01"), warehouse_dir)
    file_contents = [
        pq.read_table(file).to_pydict() for file in list_data_files(warehouse_dir)
    ]
    assert len(file_contents) > 1
    for columns in file_contents:
        sort_keys = list(zip(columns["listing_id"], columns["night"]))
        assert sort_keys == sorted(sort_keys)
    listing_ids = [
        listing_id
        for columns in file_contents
        for listing_id in set(columns["listing_id"])
    ]
    assert len(listing_ids) == len(set(listing_ids))


def test_layouts_contain_same_rows_and_sorting_reduces_size(
    spark, data_dir, warehouse_dir
):
    sizes = {
        row.layout: row
        for row in listing_layout_sizes(
            spark, str(data_dir / "sf0.1"), warehouse_dir
        ).collect()
    }
    assert (
        max(sizes["nested"].stored_bytes, sizes["sorted_flat"].stored_bytes)
        < sizes["shuffled_flat"].stored_bytes
    )
    assert min(row.times_smallest for row in sizes.values()) == 1
    flattened = spark.read.parquet(f"{warehouse_dir}/listing_nights_nested").selectExpr(
        "listing_id", "inline(nights)"
    )
    for layout in ("sorted", "shuffled"):
        assert_same_table(
            stored_tables(warehouse_dir)[f"listing_nights_{layout}"],
            flattened.toArrow(),
        )


def test_scd2_and_change_feed_are_smaller_than_daily_snapshots(spark, data_dir):
    sizes = {
        row.layout: row
        for row in user_history_layout_sizes(spark, str(data_dir / "sf0.01")).collect()
    }
    for layout in ("type_2", "change_feed"):
        assert 0 < sizes[layout].row_count < sizes["daily_snapshots"].row_count
        assert 0 < sizes[layout].stored_bytes < sizes["daily_snapshots"].stored_bytes
