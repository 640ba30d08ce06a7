"""Exact top-k neighbours by co-occurrence count, without generating all pairs in large groups.

Ties are broken by the smaller id, so among the neighbours that co-occur with a member only once, in
one large group, only the few with the smallest ids can reach the top k. Co-occurrences in large
groups are therefore looked up only for candidate pairs: those that also share a small group, each
member with the smallest ids of its large groups, and each member of several large groups with its
cohort's most frequent neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.operators.cohorts import Cohorts
from chronomart.operators.merge import union_all
from chronomart.operators.neighbors import LARGE_GROUP_SIZE
from chronomart.operators.pairs import generate_member_pairs
from chronomart.operators.skew import lookup_join
from chronomart.scratch import materialize

_PAIR_KEY = ("member", "neighbor")


def top_neighbors(
    memberships: DataFrame,
    group_sizes: DataFrame,
    k: int,
    large_group_size: int = LARGE_GROUP_SIZE,
) -> DataFrame:
    """Return the ``k`` neighbours with the most co-occurrences (``meetings``) per ``member`` and ``same_side``.

    Adds their rank as ``position``, and the ``score`` and ``neighbor_score`` summed over those co-occurrences.

    Args:
        memberships: One row per ``group`` and ``member``, with a ``side`` and a ``score``. Two
            members are on the same side if their ``side`` values are equal and not null.
        group_sizes: The output of :func:`~chronomart.operators.pairs.estimate_group_sizes`. Affects
            only performance.
        large_group_size: The size above which a group is treated as large.
    """
    large_groups = materialize(
        group_sizes.filter(F.col("size") > large_group_size), "crowds"
    )

    def join_large_groups(how: str) -> DataFrame:
        return lookup_join(
            memberships, large_groups.select("group"), ["group"], ["member"], how
        )

    totals = _expand_both_directions(
        _aggregate_by_pair(
            _all_cooccurrences(join_large_groups("left_anti"), large_groups)
        )
    )
    if not large_groups.isEmpty():
        totals = materialize(totals, "ordinary-pairs")
        large_memberships = materialize(join_large_groups("left_semi"), "crowded")
        candidate_dfs = (
            totals,
            _multi_group_candidate_pairs(large_memberships, k),
            _smallest_id_candidate_pairs(large_memberships, k),
        )
        candidates = union_all(pairs.select(*_PAIR_KEY) for pairs in candidate_dfs)
        totals = _aggregate_by_pair(
            totals.unionByName(
                _cooccurrences_for_pairs(candidates.distinct(), large_memberships)
            )
        )
    # Spark also applies the rank limit before the shuffle, so a high-degree member shuffles few rows.
    rank_window = Window.partitionBy("member", "same_side").orderBy(
        F.desc("meetings"), "neighbor"
    )
    return totals.withColumn("position", F.row_number().over(rank_window)).filter(
        F.col("position") <= k
    )


def _multi_group_candidate_pairs(large_memberships: DataFrame, k: int) -> DataFrame:
    """Return candidate pairs covering, for each member of several large groups, its top ``k`` among such members."""
    cohorts = Cohorts(large_memberships)
    # Take one extra, as the member itself may be among them.
    smallest_ids = _first(cohorts.members, ["cohort"], k + 1, "member").toDF(
        "neighbor", "other"
    )
    cooccurrences = lookup_join(
        cohorts.meetings(), smallest_ids, ["other"], ["cohort"], "inner"
    )
    top_candidates = _first(
        cooccurrences, ["cohort", "same_side"], k + 1, F.desc("meetings"), "neighbor"
    )
    return lookup_join(
        cohorts.members,
        top_candidates,
        ["cohort"],
        ["member"],
        "inner",
        F.col("member") != F.col("neighbor"),
    )


def _smallest_id_candidate_pairs(large_memberships: DataFrame, k: int) -> DataFrame:
    """Return candidate pairs covering, for each member, the ``k`` smallest ids on its own side and on other sides."""

    def pair_with(smallest_ids: DataFrame, keys: Sequence[str]) -> DataFrame:
        neighbors = smallest_ids.select(*keys, F.col("member").alias("neighbor"))
        return lookup_join(
            large_memberships,
            neighbors,
            keys,
            ["member"],
            "inner",
            F.col("member") != F.col("neighbor"),
        )

    # Take one extra, as the member itself may be among them.
    per_side = _first(large_memberships, ["group", "side"], k + 1, "member")
    # Take twice as many, as up to half of them may be on the member's own side.
    per_group = _first(per_side, ["group"], 2 * (k + 1), "member")
    return pair_with(per_side, ["group", "side"]).unionByName(
        pair_with(per_group, ["group"])
    )


def _first(
    df: DataFrame, partition_cols: Sequence[str], limit: int, *order_by: str | Column
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order_by)
    )
    return (
        df.withColumn("_place", row_number)
        .filter(F.col("_place") <= limit)
        .drop("_place")
    )


def _all_cooccurrences(memberships: DataFrame, group_sizes: DataFrame) -> DataFrame:
    return _to_cooccurrences(
        generate_member_pairs(memberships, ["group"], ["member"], group_sizes)
    )


def _cooccurrences_for_pairs(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    member_struct = F.struct("member", "side", "score")
    subjects = memberships.select("member", "group", member_struct.alias("subject"))
    objects = memberships.select(
        F.col("member").alias("neighbor"), "group", member_struct.alias("object")
    )
    pairs_with_groups = lookup_join(pairs, subjects, ["member"], ["neighbor"], "inner")
    return _to_cooccurrences(
        lookup_join(
            pairs_with_groups, objects, ["neighbor", "group"], ["member"], "inner"
        )
    )


def _to_cooccurrences(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.col("subject.member").alias("member"),
        F.col("object.member").alias("neighbor"),
        F.coalesce(F.col("subject.side") == F.col("object.side"), F.lit(False)).alias(
            "same_side"
        ),
        F.lit(1).alias("meetings"),
        F.col("subject.score").alias("score"),
        F.col("object.score").alias("neighbor_score"),
    )


def _aggregate_by_pair(cooccurrences: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("meetings", "score", "neighbor_score")]
    return cooccurrences.groupBy(*_PAIR_KEY, "same_side").agg(*sums)


def _expand_both_directions(totals: DataFrame) -> DataFrame:
    field_names = (*_PAIR_KEY, "score", "neighbor_score")

    def build_edge(*columns: str) -> Column:
        return F.struct(
            *(F.col(column).alias(name) for column, name in zip(columns, field_names))
        )

    edges = F.array(
        build_edge(*field_names),
        build_edge("neighbor", "member", "neighbor_score", "score"),
    )
    return totals.select("same_side", "meetings", F.inline(edges))
