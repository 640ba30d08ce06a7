from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chronomart.operators.dedup import first_per_key, last_per_key
from chronomart.operators.skew import (
    FILE_POSITION,
    HotKeys,
    is_broadcastable,
    lookup_join,
    repeated_lookups,
)
from chronomart.scratch import materialize
from tests.comparison import collect_sorted_rows


def make_skewed_facts(session, num_rows=24_000):
    """Build facts where a third of the rows have key 0, a sixth have a null key, and the rest are evenly distributed."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 6 != 1, F.col("id") % 997)
    return session.range(num_rows).withColumn("key", key)


def dimension(session):
    return session.range(1000).select(
        (F.col("id") % 500).alias("key"), F.col("id").alias("label")
    )


def test_only_skewed_keys_are_hot_and_shard_count_scales_with_frequency(spark):
    assert list(HotKeys(make_skewed_facts(spark), ["key"]).shards.values()) == [11, 6]
    assert HotKeys(make_skewed_facts(spark), ["id"]).shards == {}


def test_hot_key_detection_scans_input_once(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    assert (
        HotKeys(
            spark.range(5000).mapInArrow(count_scanned_rows, "id bigint"), ["id"]
        ).shards
        == {}
    )
    assert rows_scanned.value == 5000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(shuffling_spark, how):
    facts_df = make_skewed_facts(shuffling_spark, 3000)
    dim_df = dimension(shuffling_spark)
    salted_df = lookup_join(facts_df, dim_df, ["key"], ["id"], how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        facts_df.join(dim_df, "key", how).select(salted_df.columns)
    )


@pytest.fixture(scope="module")
def fixed_tasks(spark):
    """Return a session with auto-broadcast and AQE disabled, so every join shuffles into 32 partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def get_max_partition_fraction(df):
    counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_salting_distributes_hot_key_across_partitions(fixed_tasks):
    facts_df = make_skewed_facts(fixed_tasks)
    dim_df = dimension(fixed_tasks).filter("label < 500")
    assert get_max_partition_fraction(facts_df.join(dim_df, "key", "left")) > 1 / 3
    assert (
        get_max_partition_fraction(lookup_join(facts_df, dim_df, ["key"], ["id"]))
        < 1 / 10
    )


def test_exact_duplicates_are_salted_by_file_position(fixed_tasks):
    duplicates_df = materialize(make_skewed_facts(fixed_tasks).drop("id"), "copies")
    dim_df = dimension(fixed_tasks)
    joined_df = lookup_join(
        duplicates_df, dim_df.filter("label < 500"), ["key"], FILE_POSITION
    )
    assert joined_df.columns == ["key", "label"]
    assert get_max_partition_fraction(joined_df) < 1 / 10


def test_broadcast_join_skips_hot_key_detection(spark):
    assert is_broadcastable(dimension(spark)) and not is_broadcastable(
        spark.range(10**9)
    )
    failing_hot_keys = HotKeys(
        spark.range(1).select(F.raise_error("counted").cast("int").alias("key")),
        ["key"],
    )
    assert lookup_join(
        make_skewed_facts(spark),
        dimension(spark),
        ["key"],
        ["id"],
        "left_semi",
        hot=failing_hot_keys,
    ).count()


def test_lookup_join_rejects_full_join_and_mismatched_key_types(spark):
    facts_df = make_skewed_facts(spark)
    dim_df = dimension(spark)
    with pytest.raises(ValueError, match="full join"):
        lookup_join(facts_df, dim_df, ["key"], ["id"], "full")
    with pytest.raises(ValueError, match="same types"):
        lookup_join(
            facts_df,
            dim_df.withColumn("key", F.col("key").cast("int")),
            ["key"],
            ["id"],
        )


def test_deduplication_keeps_whole_rows(frame):
    df = frame(
        "key int, at int, a string, b string",
        [(1, 1, "x", None), (1, 2, None, "y"), (1, 2, None, "y")],
    )
    assert collect_sorted_rows(first_per_key(df, ["key"], ["at"])) == [
        (1, 1, "x", None)
    ]
    assert collect_sorted_rows(last_per_key(df, ["key"], ["at"], count_as="n")) == [
        (1, 2, None, "y", 3)
    ]
    with pytest.raises(ValueError, match="order_by"):
        first_per_key(df, ["key"], [])


@pytest.mark.parametrize("count", [60, 3000], ids=["even", "skewed"])
def test_repeated_lookups_match_plain_joins_and_shuffle_only_lookup_side(
    shuffling_spark, capsys, count
):
    facts_df = make_skewed_facts(shuffling_spark, count)
    dim_df = dimension(shuffling_spark)
    with repeated_lookups(facts_df, ["key"], ["id"]) as join_lookup:
        for how in ("inner", "left_semi", "left_anti"):
            assert collect_sorted_rows(join_lookup(dim_df, how)) == collect_sorted_rows(
                facts_df.join(dim_df, "key", how)
            )
        join_lookup(dim_df, "inner").explain()
    assert capsys.readouterr().out.count("ENSURE_REQUIREMENTS") == 1
