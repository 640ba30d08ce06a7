"""Tests that compare approximate aggregates with exact results, and model predictions with actual outcomes."""

from __future__ import annotations

import math
from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from chronomart.discovery import read_job_sql
from chronomart.plans.activity.churn import user_churn_model
from chronomart.plans.activity.growth import approx_active_users
from chronomart.plans.actors.network import approx_actor_reach
from chronomart.plans.facts.lateness import approx_arrival_delay_quantiles
from chronomart.plans.players.forecast import player_points_forecast
from chronomart.streaming.sketches import stream_approx_daily_users
from tests.comparison import in_order, collect_sorted_rows, run_sql


@pytest.fixture(params=["sample", "awkward"])
def source_dir(request, data_dir, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_dir / "sf0.1")


def run_reference_sql(job, query_name, source_dir):
    return in_order(
        tuple(row.values())
        for row in run_sql(read_job_sql(job, query_name), source_dir).to_pylist()
    )


def test_active_user_estimates_are_within_five_percent(spark, source_dir):
    exact_counts = run_reference_sql(
        approx_active_users, "exact_active_users", source_dir
    )
    estimates = {
        row[:3]: row[3]
        for row in collect_sorted_rows(approx_active_users(spark, source_dir))
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact_counts}, rel=0.05, abs=2
    )


def test_streaming_daily_user_estimates_are_within_five_percent(spark, source_dir):
    exact_rows = run_reference_sql(
        approx_active_users, "exact_active_users", source_dir
    )
    exact_counts = {
        day: user_count
        for grain, day, device, user_count in exact_rows
        if (grain, device) == ("day", "all")
    }
    assert dict(
        stream_approx_daily_users(spark, source_dir).collect()
    ) == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_costar_estimates_are_within_five_percent(spark, source_dir):
    exact_counts = run_reference_sql(
        approx_actor_reach, "exact_costar_counts", source_dir
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(approx_actor_reach(spark, source_dir))
    }
    assert estimates == pytest.approx(
        {row[:2]: row[2] for row in exact_counts}, rel=0.05, abs=2
    )


def test_delay_percentiles_are_within_rank_error_tolerance(shuffling_spark, source_dir):
    delays = dict(
        run_reference_sql(
            approx_arrival_delay_quantiles, "sorted_arrival_delays", source_dir
        )
    )
    estimates = collect_sorted_rows(
        approx_arrival_delay_quantiles(shuffling_spark, source_dir)
    )
    assert [row[:3] for row in estimates] == [
        (d, p, len(delays[d])) for d in sorted(delays) for p in (50, 90, 95, 99)
    ]
    for device, percentile, count, estimate in estimates:
        min_rank = max(math.floor((percentile / 100 - 0.002) * count), 1)
        max_rank = min(math.ceil((percentile / 100 + 0.002) * count) + 1, count)
        assert delays[device][min_rank - 1] <= estimate <= delays[device][max_rank - 1]


def area_under_curve(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_churn_model_auc_is_near_or_above_idle_days_baseline(spark, data_dir):
    user_ids, idle_days, labels = zip(
        *run_reference_sql(user_churn_model, "churn_outcomes", data_dir / "sf0.1")
    )
    scored_user_ids, probabilities, churned = zip(
        *collect_sorted_rows(user_churn_model(spark, str(data_dir / "sf0.1")))
    )
    assert (scored_user_ids, churned) == (user_ids, labels)
    assert 0 <= min(probabilities) and max(probabilities) <= 1
    assert (
        area_under_curve(probabilities, labels)
        >= area_under_curve(idle_days, labels) - 0.03
    )


def test_churn_model_does_not_leak_future_data(spark, data_dir, sources):
    past_events = pq.read_table(
        data_dir / "sf0.01/user_events.parquet",
        filters=[("event_time", "<", datetime(2024, 2, 26))],
    )
    with_future, without_future = (
        dict(user_churn_model(spark, input_dir).drop("churned").collect())
        for input_dir in (
            str(data_dir / "sf0.01"),
            sources(user_events=past_events.to_pylist()),
        )
    )
    assert with_future == pytest.approx(without_future, abs=1e-6)


@pytest.mark.parametrize(
    "days", [[25], range(1, 26)], ids=["no earlier cutoff", "nobody ever churned"]
)
def test_churn_model_handles_empty_or_single_class_training_data(spark, sources, days):
    logins = [
        {"user_id": 1, "event_type": "login", "event_time": datetime(2024, 2, day)}
        for day in days
    ]
    ((user_id, probability, churned),) = collect_sorted_rows(
        user_churn_model(spark, sources(user_events=logins), date(2024, 2, 25))
    )
    assert (user_id, churned) == (1, True)
    assert 0 <= probability <= 0.5


def test_forecast_outperforms_last_season_baseline(spark, data_dir):
    forecast = (
        player_points_forecast(spark, str(data_dir / "sf0.1"))
        .toArrow()
        .to_pandas()
        .dropna()
    )
    forecast_error = np.linalg.norm(forecast.predicted_pts - forecast.actual_pts)
    baseline_error = np.linalg.norm(forecast.last_pts - forecast.actual_pts)
    assert len(forecast) >= 1000
    assert forecast_error <= 0.97 * baseline_error


def test_forecast_covers_all_scorers_and_does_not_leak_future_data(
    spark, awkward_dir, sources
):
    past_seasons = pq.read_table(
        f"{awkward_dir}/player_seasons.parquet", filters=[("season", "<=", 2021)]
    )
    with_future = collect_sorted_rows(player_points_forecast(spark, awkward_dir))
    without_future = collect_sorted_rows(
        player_points_forecast(spark, sources(player_seasons=past_seasons.to_pylist()))
    )
    expected_scorers = run_reference_sql(
        player_points_forecast, "points_of_last_two_seasons", awkward_dir
    )
    assert [
        (name, last_pts, actual_pts) for name, last_pts, _, actual_pts in with_future
    ] == expected_scorers
    assert all(row[2] >= 0 for row in with_future)
    assert [row[2] for row in with_future] == pytest.approx(
        [row[2] for row in without_future]
    )


@pytest.mark.parametrize(
    "seasons", [[2021], [2020, 2021]], ids=["no example", "one example"]
)
def test_forecast_repeats_last_season_when_training_data_is_empty_or_constant(
    spark, sources, seasons
):
    rows = [{"player_name": "a", "season": season, "pts": 7.5} for season in seasons]
    assert collect_sorted_rows(
        player_points_forecast(spark, sources(player_seasons=rows))
    ) == [("a", 7.5, 7.5, None)]
