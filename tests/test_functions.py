from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chronomart.functions.arrays import (
    array_sum,
    consecutive_run_lengths,
    first_element,
    last_element,
    sorted_distinct_with_null,
)
from chronomart.functions.bitsets import bit_mask, word_index
from chronomart.functions.json_text import is_json_object, json_field, json_object
from chronomart.functions.numbers import exact_money, safe_divide
from chronomart.functions.text import blank_to_null
from chronomart.functions.tiers import classify_tier
from chronomart.functions.times import hour_start, seconds_between, time_bucket


@pytest.fixture
def evaluate(frame, shuffling_spark):
    """Return a helper that applies a column function to values of a given Spark type and collects the results."""

    def apply(column_fn, data_type, values):
        df = frame(f"x {data_type}", [(value,) for value in values], shuffling_spark)
        return [result for (result,) in df.select(column_fn(F.col("x"))).collect()]

    return apply


def test_score_equal_to_threshold_gets_lower_tier(evaluate):
    tiers = evaluate(
        lambda x: classify_tier(x, (20, 15, 10)),
        "float",
        [20.1, 20.0, 15.0, 10.0, None, float("nan")],
    )
    assert tiers == ["star", "good", "average", "bad", "bad", "bad"]


@pytest.mark.parametrize("thresholds", [(10, 15, 20), (20, 15)])
def test_thresholds_must_be_descending_and_match_label_count(spark, thresholds):
    with pytest.raises(ValueError):
        classify_tier(F.col("x"), thresholds)


def test_safe_divide_treats_zero_denominator_as_one(evaluate):
    assert evaluate(lambda x: safe_divide(F.lit(12), x), "int", [8, 0, None]) == [
        1.5,
        12.0,
        None,
    ]


def test_exact_money_rounds_to_cents_and_nulls_non_finite_values(evaluate):
    assert evaluate(exact_money, "double", [0.126, float("nan"), float("inf")]) == [
        Decimal("0.13"),
        None,
        None,
    ]


def test_blank_to_null_only_nulls_empty_or_all_space_strings(evaluate):
    assert evaluate(blank_to_null, "string", ["", "  ", " a ", "\t", None]) == [
        None,
        None,
        " a ",
        "\t",
        None,
    ]


def test_first_and_last_element_handle_empty_and_null_arrays(evaluate):
    arrays = [[1, 2], [], None]
    assert evaluate(first_element, "array<int>", arrays) == [1, None, None]
    assert evaluate(last_element, "array<int>", arrays) == [2, None, None]


def test_array_sum_skips_nulls_and_does_not_overflow(evaluate):
    assert evaluate(
        lambda x: array_sum(x, "bigint"), "array<int>", [[2**31 - 1, None, 1], []]
    ) == [2**31, 0]


def test_consecutive_run_lengths(evaluate):
    assert evaluate(
        consecutive_run_lengths, "array<int>", [[3, 4, 7, 9, 10, 11], [5], []]
    ) == [[2, 1, 3], [1], []]


def test_sorted_distinct_keeps_single_trailing_null(frame):
    df = frame("x int", [(2,), (None,), (1,), (2,), (None,)])
    assert df.agg(sorted_distinct_with_null(F.col("x"))).first()[0] == [1, 2, None]


def test_each_integer_maps_to_unique_bit_position(evaluate):
    numbers = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    assert len(
        set(evaluate(lambda x: F.struct(word_index(x), bit_mask(x)), "bigint", numbers))
    ) == len(numbers)


def test_json_preserves_nulls_and_round_trips_strings(evaluate):
    assert evaluate(json_object, "string", [None]) == ['{"x":null}']
    strings = [' "Zoë" \\ 李', "", None]
    assert (
        evaluate(lambda x: json_field(json_object(x), "x"), "string", strings)
        == strings
    )


def test_is_json_object_accepts_only_single_well_formed_object(evaluate):
    # The malformed payloads are synthetic test data.
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a":1,"a":2}']
    invalid = [
        None,
        "",
        "null",
        "1",
        '"x"',
        "[{}]",
        "{",
        "{}{}",
        "{},{}",
        "{} x",
        "{}]}",
        '{}],"seal":1}',
        "{'a':1}",
    ]
    invalid += [
        '{}],"x":[1',
        '{}],"body":[{}',
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":{"b":tru}}',
        '{"a":"\\q"}',
    ]
    assert evaluate(is_json_object, "string", valid + invalid) == [True] * len(
        valid
    ) + [False] * len(invalid)


def test_time_functions_ignore_session_time_zone_dst_gap(evaluate):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 250_000)
    assert evaluate(hour_start, "timestamp_ntz", [dst_gap_timestamp]) == [
        datetime(2024, 3, 10, 2)
    ]
    assert evaluate(
        lambda x: seconds_between(hour_start(x), x),
        "timestamp_ntz",
        [dst_gap_timestamp],
    ) == [1800.25]


def test_time_buckets_have_equal_width_across_unix_epoch(evaluate):
    timestamps = [
        datetime(1970, 1, 1) + timedelta(seconds=s)
        for s in (-300.5, -300, -0.5, 0, 299.9, 300)
    ]
    buckets = evaluate(
        lambda x: time_bucket(x, timedelta(minutes=5)), "timestamp_ntz", timestamps
    )
    assert [bucket - buckets[0] for bucket in buckets] == [0, 1, 1, 2, 2, 3]
