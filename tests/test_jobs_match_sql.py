"""Test that every job with an equivalent SQL query returns the same result as that query.

Jobs run on the sample data, and on edge-case tables in a session with broadcast joins disabled. On the
edge-case data, jobs that write tables run twice to verify idempotency. Incremental jobs must also
produce the same result when a partial load of their sources precedes the full load.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime

import pytest

from chronomart.discovery import discover_all_jobs, get_equivalent_sql
from chronomart.plans.activity.loads import LOAD_COLUMNS
from chronomart.sources.inputs import SOURCE_SCHEMAS
from tests.awkward_data import generate_edge_case_tables
from tests.building import stored_tables, writes_to_warehouse
from tests.comparison import assert_same_table, run_sql

JOBS = discover_all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_equivalent_sql(job)]
TABLE_WRITING_JOBS = [name for name, job in JOBS.items() if writes_to_warehouse(job)]

# Small jobs spend most of their time waiting on stages, so run several concurrently.
MAX_CONCURRENT_JOBS = 6

# Incremental jobs that return their persisted state. Excludes streaming jobs, which are tested separately,
# and the two steps that must use their persisted starting state as is (player history, pruning).
JOBS_RETURNING_STATE = """
    actors_cumulative_load actors_history_replay actors_scd_increment daily_loads_gated facts_denormalize
    facts_from_logs facts_late_dimension_repair facts_outlive_logs facts_partition_overwrite
    graph_pair_edges_merge players_cumulative_load players_cumulative_replay user_dimension_upsert
    user_monthly_metric_arrays user_scd2_bitemporal user_scd2_daily_merge users_cumulative_activity
    users_late_events_restatement warehouse_metrics_run facts_bitemporal_lookup""".split()
# These jobs return only the changes made by a run, so their output tables are compared instead.
JOBS_RETURNING_CHANGES = [
    "late_facts_restatement",
    "players_late_rows_restatement",
    "warehouse_erasure",
]
# Audit columns that record how a row was loaded, so they are expected to depend on arrival order.
LOAD_METADATA_COLUMNS = (
    "merge_action",
    "first_dimension_date",
    "was_repaired",
    *LOAD_COLUMNS,
)


def submit_selected_jobs(
    request, run_job: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``run_job`` for each job needed by this module's selected tests that use the calling fixture."""
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    dependent_tests = [
        test for test in selected_tests if request.fixturename in test.fixturenames
    ]
    job_names = dict.fromkeys(test.callspec.params["name"] for test in dependent_tests)
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def sample_runs(request, spark, data_dir):
    yield from submit_selected_jobs(
        request, lambda name: JOBS[name](spark, str(data_dir / "sf0.01")).toArrow()
    )


@pytest.fixture(scope="module")
def awkward_runs(request, shuffling_spark, awkward_dir, tmp_path_factory):
    warehouse_root = tmp_path_factory.mktemp("warehouses")

    def run_job(name: str):
        options = (
            {"warehouse_dir": str(warehouse_root / name)}
            if name in TABLE_WRITING_JOBS
            else {}
        )
        result = JOBS[name](shuffling_spark, awkward_dir, **options).toArrow()
        first_run_tables = stored_tables(warehouse_root / name)
        if options:
            JOBS[name](shuffling_spark, awkward_dir, **options)
        return result, first_run_tables, stored_tables(warehouse_root / name)

    yield from submit_selected_jobs(request, run_job)


@pytest.fixture(scope="module")
def runs_after_a_part(request, spark, sources, awkward_dir, tmp_path_factory):
    """Run each job on partial sources, then on the full sources.

    The partial sources omit an intermediate snapshot, half a day of events, half of the latest
    ``game_details`` load, and similar slices of other tables.
    """
    full_sources = generate_edge_case_tables(seed=1)
    warehouse_root = tmp_path_factory.mktemp("warehouses")
    latest_loaded_at = max(row["loaded_at"] for row in full_sources["game_details"])
    late_window = (datetime(2024, 3, 10, 1), datetime(2024, 3, 10, 12))
    late_row_predicates = {
        "user_snapshots": lambda row: row["snapshot_date"] == date(2024, 3, 8),
        "user_events": lambda row: row["event_time"]
        and late_window[0] < row["event_time"] < late_window[1],
        "game_details": lambda row: row["loaded_at"] == latest_loaded_at
        and row["player_id"] % 2,
        "raw_logs": lambda row: row["rcv_ts"].month == 2 and row["rec_id"] % 2,
        "crm_contacts": lambda row: row["updated_at"] > late_window[0],
        "player_seasons": lambda row: row["season"] == 2001
        and row["loaded_at"].year >= 2023,
        "actor_films": lambda row: row["year"] == 1982 and row["filmid"][-1] in "02468",
    }
    partial_sources = {
        name: [row for row in full_sources[name] if not is_late(row)]
        for name, is_late in late_row_predicates.items()
    }
    assert all(
        0 < len(partial_sources[name]) < len(full_sources[name])
        for name in partial_sources
    )
    partial_source_dir = sources(**full_sources | partial_sources)

    def run_job(name: str):
        JOBS[name](spark, partial_source_dir, str(warehouse_root / name))
        return JOBS[name](
            spark, awkward_dir, str(warehouse_root / name)
        ).toArrow(), stored_tables(warehouse_root / name)

    yield from submit_selected_jobs(request, run_job)


@pytest.fixture(scope="module")
def empty_runs(request, spark, sources):
    source_dir = sources(**{table: [] for table in SOURCE_SCHEMAS})
    yield from submit_selected_jobs(
        request, lambda name: JOBS[name](spark, source_dir).count()
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_data(name, sample_runs, data_dir):
    assert_same_table(
        sample_runs[name].result(),
        run_sql(get_equivalent_sql(JOBS[name]), data_dir / "sf0.01"),
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_case_data(name, awkward_runs, awkward_dir):
    result, _, _ = awkward_runs[name].result()
    assert result.num_rows > 0
    assert_same_table(result, run_sql(get_equivalent_sql(JOBS[name]), awkward_dir))


@pytest.mark.parametrize("name", TABLE_WRITING_JOBS)
def test_rerun_is_idempotent(name, awkward_runs):
    _, first_run_tables, second_run_tables = awkward_runs[name].result()
    assert first_run_tables and first_run_tables.keys() == second_run_tables.keys()
    for table in first_run_tables:
        assert_same_table(second_run_tables[table], first_run_tables[table])


@pytest.mark.parametrize("name", JOBS_RETURNING_STATE + JOBS_RETURNING_CHANGES)
def test_partial_then_full_load_matches_fresh_load(
    name, awkward_runs, runs_after_a_part
):
    (fresh_result, fresh_tables, _), (incremental_result, incremental_tables) = (
        awkward_runs[name].result(),
        runs_after_a_part[name].result(),
    )
    if name in JOBS_RETURNING_CHANGES:
        for table in fresh_tables:
            assert_same_table(incremental_tables[table], fresh_tables[table])
    else:
        data_columns = [
            column
            for column in fresh_result.column_names
            if column not in LOAD_METADATA_COLUMNS
        ]
        assert_same_table(
            incremental_result.select(data_columns), fresh_result.select(data_columns)
        )


@pytest.mark.parametrize("name", JOBS)
def test_empty_sources_return_only_per_day_or_per_table_rows(name, empty_runs):
    per_day_row_counts = {
        "active_users_rolling": 70,
        "partition_readiness": 2 * 71,
        "daily_loads_gated": 2 * 71,
    }
    per_table_row_counts = {
        "listing_layout_sizes": 3,
        "user_history_layout_sizes": 3,
        "warehouse_erasure": 5,
    }
    assert empty_runs[name].result() == (per_day_row_counts | per_table_row_counts).get(
        name, 0
    )
