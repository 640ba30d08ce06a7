"""Count each entity's distinct neighbors through shared groups, without enumerating pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.bitsets import bit_mask, word_index
from chronomart.functions.numbers import sum_or_zero
from chronomart.operators.cohorts import Cohorts
from chronomart.operators.skew import HotKeys, lookup_join
from chronomart.scratch import materialize

# Groups with more members than this are treated as large and counted separately.
LARGE_GROUP_SIZE = 500

# Members are numbered within ranges of about a million IDs.
ID_RANGE_BITS = 20

# 2**13 registers give a standard error of about 1.2% and a sketch size of at most 4 KB.
NEIGHBOR_HLL_PRECISION = 13

_COUNT_COLUMNS = ("same_side_count", "other_side_count", "neighbor_count")


def neighbor_counts(
    memberships_df: DataFrame,
    member_col: str,
    group_col: str,
    side_col: str,
    large_group_size: int = LARGE_GROUP_SIZE,
) -> DataFrame:
    """Compute the exact ``same_side_count``, ``other_side_count`` and ``neighbor_count`` for each member.

    ``memberships_df`` should be a materialized table with one row per integer member ID and group. Two
    members of a group are on the same side if their ``side_col`` values are equal and non-null.

    The members of each side are encoded as a sparse bitmap, with one row per 64-bit word. A member's
    neighbors are the bitwise OR of its groups' bitmaps, so one row represents up to 64 pairs and no
    full member list or neighbor set is ever collected in one place. Groups above ``large_group_size``
    are not expanded: their neighbors are counted from side and cohort sizes, and a member's small
    groups contribute only the neighbors not already counted in its large groups.
    """
    memberships_df = memberships_df.select(member_col, group_col, side_col).toDF(
        "member", "group", "side"
    )
    indexed_df = lookup_join(
        memberships_df, _assign_bit_positions(memberships_df), ["member"], ["group"]
    )
    side_bitmaps_df = indexed_df.groupBy("group", "side", "word").agg(
        F.bit_or("bit").alias("bits")
    )
    large_groups_df = materialize(
        memberships_df.groupBy("group")
        .count()
        .filter(F.col("count") > large_group_size),
        "crowds",
    )
    hot_groups = HotKeys(memberships_df, ["group"])
    if large_groups_df.isEmpty():
        counts_df = _count_set_bits(
            _build_neighbor_bitmaps(indexed_df, side_bitmaps_df, hot_groups)
        )
    else:
        large_members_df = lookup_join(
            memberships_df,
            large_groups_df,
            ["group"],
            ["member"],
            "left_semi",
            hot=hot_groups,
        )
        large_members_df = materialize(large_members_df, "crowded")
        side_bitmaps_df = materialize(side_bitmaps_df, "rosters")
        small_members_df = lookup_join(
            indexed_df,
            large_groups_df,
            ["group"],
            ["member"],
            "left_anti",
            hot=hot_groups,
        )
        neighbors_df = materialize(
            _build_neighbor_bitmaps(small_members_df, side_bitmaps_df, hot_groups),
            "ordinary-neighbours",
        )
        counts_df = _count_set_bits(
            _exclude_large_group_neighbors(
                neighbors_df, large_members_df, side_bitmaps_df
            )
        ).unionByName(_count_large_group_neighbors(large_members_df))
    return counts_df.groupBy(F.col("member").alias(member_col)).agg(
        *(sum_or_zero(name).alias(name) for name in _COUNT_COLUMNS)
    )


def approx_neighbor_counts(
    memberships_df: DataFrame,
    member_col: str,
    group_col: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Compute the exact ``group_count`` and estimated ``approx_neighbors`` for each member.

    ``memberships_df`` has one row per member and group. Each group is aggregated into a bounded-size
    HyperLogLog sketch, and a member's neighbors are estimated from the union of its groups' sketches.
    The cost is linear in the number of memberships, regardless of group size.
    """
    sketch = F.hll_sketch_agg(
        _hash_for_sketch(F.col(member_col)), NEIGHBOR_HLL_PRECISION
    )
    sketches_df = memberships_df.groupBy(group_col).agg(sketch.alias("_roster"))
    cardinality = F.hll_sketch_estimate(F.hll_union_agg("_roster"))
    return (
        lookup_join(
            memberships_df,
            sketches_df,
            [group_col],
            [member_col],
            "inner",
            hot=hot_keys,
        )
        .groupBy(member_col)
        .agg(
            F.count("*").alias("group_count"),
            F.greatest(cardinality - 1, F.lit(0)).alias("approx_neighbors"),
        )
    )


def _assign_bit_positions(memberships_df: DataFrame) -> DataFrame:
    """Assign each member a bitmap word and bit, so that members of the same side tend to share words.

    Members are numbered per side and ID range, which bounds the window partition size however large
    a side is. Each word is identified by its smallest member ID.
    """
    partition_cols = ["home", "id_range"]
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy("member")
    )
    positions_df = (
        memberships_df.groupBy("member")
        .agg(F.min("side").alias("home"))
        .withColumn("id_range", F.shiftright("member", ID_RANGE_BITS))
        .withColumns({"index": word_index(row_number), "bit": bit_mask(row_number)})
        .select(
            "member",
            F.min("member")
            .over(Window.partitionBy(*partition_cols, "index"))
            .alias("word"),
            "bit",
        )
    )
    return materialize(positions_df, "seats")


def _build_neighbor_bitmaps(
    indexed_df: DataFrame, side_bitmaps_df: DataFrame, hot_groups: HotKeys
) -> DataFrame:
    """Build bitmaps of same-side, other-side and all neighbors for each member and word."""
    members_df = indexed_df.withColumnsRenamed({"side": "own_side", "word": "own_word"})
    exclude_self_mask = F.when(
        F.col("word") == F.col("own_word"), F.bitwise_not("bit")
    ).otherwise(-1)
    neighbor_bits = F.col("bits").bitwiseAND(exclude_self_mask)
    is_same_side = F.col("side") == F.col("own_side")
    masks = (
        F.when(is_same_side, neighbor_bits).otherwise(0),
        F.when(is_same_side, 0).otherwise(neighbor_bits),
        neighbor_bits,
    )
    return (
        lookup_join(
            members_df, side_bitmaps_df, ["group"], ["member"], "inner", hot=hot_groups
        )
        .groupBy("member", "word")
        .agg(*(F.bit_or(mask).alias(name) for name, mask in zip(_COUNT_COLUMNS, masks)))
    )


def _count_large_group_neighbors(large_members_df: DataFrame) -> DataFrame:
    """Return partial counts that sum, per member, to its distinct neighbors in large groups.

    Two members can share multiple large groups only if both belong to more than one. Those pairs are
    counted by cohort to avoid double counting. All other pairs are counted from group and side sizes.
    """
    cohorts = Cohorts(large_members_df)
    labeled_df = materialize(
        large_members_df.join(cohorts.members, "member", "left"), "crowd-seats"
    )
    is_multi_group = F.col("cohort").isNotNull()
    counts_df = labeled_df
    for keys, name in ((["group"], "in_group"), (["group", "side"], "on_side")):
        sizes_df = labeled_df.groupBy(*keys).agg(
            F.count("*").alias("everyone"),
            F.count_if(~is_multi_group).alias("visitors"),
        )
        num_neighbors = F.coalesce(
            F.when(is_multi_group, F.col("visitors")).otherwise(F.col("everyone") - 1),
            F.lit(0),
        )
        counts_df = lookup_join(
            counts_df, sizes_df, keys, ["member"], hot=HotKeys(labeled_df, keys)
        )
        counts_df = counts_df.withColumn(name, num_neighbors).drop(
            "everyone", "visitors"
        )
    group_counts_df = counts_df.select(
        "member", "on_side", F.col("in_group") - F.col("on_side"), "in_group"
    ).toDF("member", *_COUNT_COLUMNS)

    is_same_side, num_neighbors = F.col("same_side"), F.col("size") - (
        F.col("cohort") == F.col("other")
    ).cast("int")
    conditions = dict(zip(_COUNT_COLUMNS, (is_same_side, ~is_same_side, F.lit(True))))
    cohort_counts_df = (
        cohorts.meetings()
        .groupBy("cohort", "other")
        .agg(
            *(
                F.max(F.when(condition, num_neighbors)).alias(name)
                for name, condition in conditions.items()
            )
        )
        .groupBy("cohort")
        .agg(*(sum_or_zero(name).alias(name) for name in _COUNT_COLUMNS))
    )
    return group_counts_df.unionByName(
        lookup_join(cohorts.members, cohort_counts_df, ["cohort"], ["member"]).drop(
            "cohort"
        )
    )


def _exclude_large_group_neighbors(
    neighbors_df: DataFrame, large_members_df: DataFrame, side_bitmaps_df: DataFrame
) -> DataFrame:
    """Clear the bits of neighbors that are already counted in any of the member's large groups."""
    group_bitmaps_df = side_bitmaps_df.groupBy("group", "word").agg(
        F.bit_or("bits").alias("group_bits")
    )
    joined_df = lookup_join(neighbors_df, large_members_df, ["member"], ["word"])
    joined_df = lookup_join(joined_df, group_bitmaps_df, ["group", "word"], ["member"])
    joined_df = lookup_join(
        joined_df, side_bitmaps_df, ["group", "side", "word"], ["member"]
    )
    same_side_bits = F.coalesce("bits", F.lit(0))
    group_bits = F.coalesce("group_bits", F.lit(0))
    counted_masks = zip(
        _COUNT_COLUMNS,
        (same_side_bits, group_bits.bitwiseXOR(same_side_bits), group_bits),
    )
    remaining_bits = (
        F.bit_and(F.col(name).bitwiseAND(F.bitwise_not(mask))).alias(name)
        for name, mask in counted_masks
    )
    return joined_df.groupBy("member", "word").agg(*remaining_bits)


def _count_set_bits(bitmaps_df: DataFrame) -> DataFrame:
    return bitmaps_df.select(
        "member", *(F.bit_count(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _hash_for_sketch(identifier: Column) -> Column:
    # Hash first because HLL sketches ignore the empty string, which is a valid identifier.
    return F.xxhash64(identifier)
