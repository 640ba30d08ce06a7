"""Test the graph operators against brute-force implementations that enumerate every pair."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from chronomart.operators.components import connected_components
from chronomart.operators.neighbors import approx_neighbor_counts, neighbor_counts
from chronomart.operators.pagerank import pagerank
from chronomart.operators.pairs import estimate_group_sizes, generate_member_pairs
from chronomart.operators.separation import separation
from chronomart.operators.top_neighbors import top_neighbors
from tests.comparison import in_order, collect_sorted_rows

MEMBERSHIP_SCHEMA = "grp bigint, member bigint"


@pytest.fixture(scope="module")
def groups() -> dict[int, list[int]]:
    """Generate small groups, one skewed group with a third of all memberships, and two isolated members."""
    rng = Random(5)
    small_groups = {
        group: rng.sample(range(-100, 200), rng.randint(1, 5))
        for group in range(1, 100)
    }
    return {
        0: rng.sample(range(-100, 200), 150),
        **small_groups,
        100: [2**40],
        101: [2**40],
        102: [1000],
    }


def memberships(groups):
    return [(group, member) for group, members in groups.items() for member in members]


def weights(groups) -> dict[int, Counter]:
    edge_weights = {member: Counter() for _, member in memberships(groups)}
    for members in groups.values():
        for a, b in permutations(members, 2):
            edge_weights[a][b] += 1
    return edge_weights


@pytest.fixture(scope="module")
def many_tasks(spark):
    """Return a session with AQE partition coalescing disabled, so no single task processes a whole test graph."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("block_size", [2, 16, 500])
def test_each_pair_is_generated_once_for_any_block_size(frame, groups, block_size):
    pairs_df = generate_member_pairs(
        frame(MEMBERSHIP_SCHEMA, memberships(groups)),
        ["grp"],
        ["member"],
        block_size=block_size,
    )
    expected = [
        (group, b, a)
        for group, members in groups.items()
        for a, b in combinations(sorted(members), 2)
    ]
    assert collect_sorted_rows(
        pairs_df.select("grp", "subject.member", "object.member")
    ) == sorted(expected)


def test_large_group_pairs_are_distributed_across_partitions(spark):
    large_group_df = spark.range(600).select(
        F.lit(1).alias("grp"), F.col("id").alias("member")
    )
    partition_counts_df = (
        generate_member_pairs(large_group_df, ["grp"], ["member"], block_size=30)
        .groupBy(F.spark_partition_id())
        .count()
    )
    counts = [count for _, count in partition_counts_df.collect()]
    assert sum(counts) == 600 * 599 // 2
    assert max(counts) < sum(counts) / 4


def test_pair_ordering_treats_null_as_lowest(frame):
    members_df = frame(
        "grp int, name string, id int", [(1, None, 9), (1, "", 2), (1, "", 1)]
    )
    pairs_df = generate_member_pairs(members_df, ["grp"], ["name", "id"])
    assert collect_sorted_rows(pairs_df.select("subject.id", "object.id")) == [
        (1, 9),
        (2, 1),
        (2, 9),
    ]


@pytest.mark.parametrize(
    "crowd_size", [3, 40, 500], ids=["many crowds", "one crowd", "no crowd"]
)
def test_neighbor_counts_are_exact(frame, shuffling_spark, groups, crowd_size):
    rng = Random(6)
    sides = {
        membership: rng.choice(["x", "y", None]) for membership in memberships(groups)
    }
    neighbors = defaultdict(set)
    for group, members in groups.items():
        for a, b in permutations(members, 2):
            neighbors[
                a, sides[group, a] is not None and sides[group, a] == sides[group, b]
            ].add(b)
    expected = [
        (
            m,
            len(neighbors[m, True]),
            len(neighbors[m, False]),
            len(neighbors[m, True] | neighbors[m, False]),
        )
        for m in weights(groups)
    ]
    memberships_df = frame(
        f"{MEMBERSHIP_SCHEMA}, side string",
        [(*key, side) for key, side in sides.items()],
        shuffling_spark,
    )
    assert collect_sorted_rows(
        neighbor_counts(memberships_df, "member", "grp", "side", crowd_size)
    ) == sorted(expected)


@pytest.mark.parametrize(
    "crowd_size", [3, 40, 500], ids=["many crowds", "two crowds", "no crowd"]
)
def test_top_neighbors_are_independent_of_large_group_threshold(
    frame, groups, crowd_size
):
    rng, groups = Random(8), {**groups, 200: range(-20, 60)}
    membership_attrs = {
        (group, member): (
            "x" if member < -70 else rng.choice(["x", "y", "z", None]),
            rng.randrange(9),
        )
        for group, member in memberships(groups)
    }
    pair_scores = defaultdict(lambda: defaultdict(list))
    for group, members in groups.items():
        for a, b in permutations(members, 2):
            (side, score), (other_side, other_score) = (
                membership_attrs[group, a],
                membership_attrs[group, b],
            )
            pair_scores[a, side is not None and side == other_side][b].append(
                (score, other_score)
            )
    expected = [
        (
            *ranking_key,
            position,
            neighbor,
            len(neighbor_scores[neighbor]),
            *map(sum, zip(*neighbor_scores[neighbor])),
        )
        for ranking_key, neighbor_scores in pair_scores.items()
        for position, neighbor in enumerate(
            sorted(
                neighbor_scores, key=lambda other: (-len(neighbor_scores[other]), other)
            )[:3],
            start=1,
        )
    ]
    memberships_df = frame(
        "group bigint, member bigint, side string, score int",
        [(*key, *attrs) for key, attrs in membership_attrs.items()],
    )
    result_df = top_neighbors(
        memberships_df,
        estimate_group_sizes(memberships_df, ["group"], ["member"]),
        3,
        crowd_size,
    )
    columns = [
        "member",
        "same_side",
        "position",
        "neighbor",
        "meetings",
        "score",
        "neighbor_score",
    ]
    assert collect_sorted_rows(result_df.select(columns)) == sorted(expected)


def test_large_groups_with_identical_members_avoid_pair_explosion(spark):
    """Enumerating all pairs in these two groups would produce 2.5 billion rows."""
    member = F.col("id") % 50_000
    memberships_df = spark.range(100_000).select(
        F.floor(F.col("id") / 50_000), member, (member % 2).cast("string"), F.lit(1)
    )
    memberships_df = memberships_df.toDF("group", "member", "side", "score")
    counts_df = neighbor_counts(memberships_df, "member", "group", "side")
    assert collect_sorted_rows(counts_df.groupBy(counts_df.columns[1:]).count()) == [
        (24_999, 25_000, 49_999, 50_000)
    ]
    grouped_top_neighbors = top_neighbors(
        memberships_df, estimate_group_sizes(memberships_df, ["group"], ["member"]), 1
    ).groupBy("same_side", "neighbor", "meetings")
    assert collect_sorted_rows(grouped_top_neighbors.count()) == [
        *((False, neighbor, 2, 25_000) for neighbor in (0, 1)),
        *((True, neighbor, 2, 24_999 if neighbor < 2 else 1) for neighbor in range(4)),
    ]


def test_approx_neighbor_counts_are_within_tolerance_for_large_group(shuffling_spark):
    large_group_df = shuffling_spark.range(20_000).select(
        F.lit(0).alias("grp"), F.col("id").alias("member")
    )
    estimates_df = (
        approx_neighbor_counts(large_group_df, "member", "grp")
        .select("approx_neighbors")
        .distinct()
    )
    assert [estimate for (estimate,) in estimates_df.collect()] == [
        pytest.approx(19_999, rel=0.05)
    ]


def test_pagerank_matches_power_iteration(frame, groups):
    edge_weights = weights(groups)
    scores = dict.fromkeys(edge_weights, 1 / len(edge_weights))
    for _ in range(4):
        dangling_mass = sum(
            score for member, score in scores.items() if not edge_weights[member]
        )
        scores = {
            member: (0.15 + 0.85 * dangling_mass) / len(edge_weights)
            + 0.85
            * sum(
                scores[other] * weight / edge_weights[other].total()
                for other, weight in neighbors.items()
            )
            for member, neighbors in edge_weights.items()
        }
    actual_scores = dict(
        pagerank(
            frame(MEMBERSHIP_SCHEMA, memberships(groups)), "member", "grp", iterations=4
        ).collect()
    )
    assert actual_scores == pytest.approx(scores, rel=1e-12)
    assert sum(actual_scores.values()) == pytest.approx(1)


def test_connected_components_on_long_paths_and_star_graph(frame, many_tasks):
    shuffled_ids = Random(7).sample(range(1000, 1200), 200)
    components = [
        list(range(-50, 250)),
        shuffled_ids,
        list(range(2000, 2300)),
        [2**62],
        [5000, 5001],
    ]
    edges = [
        *pairwise(components[0]),
        *pairwise(shuffled_ids),
        *((2299, leaf) for leaf in components[2]),
        (5001, 5000),
    ]
    nodes_df = frame(
        "id bigint",
        [(node,) for component in components for node in component],
        many_tasks,
    )
    result_df = connected_components(
        nodes_df, "id", frame("a bigint, b bigint", edges, many_tasks), F.count("*")
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, min(component), len(component))
        for component in components
        for node in component
    )


def test_isolated_nodes_form_singleton_components(frame):
    result_df = connected_components(
        frame("id bigint", [(1,), (2,)]), "id", frame("a bigint, b bigint", [(1, 1)])
    )
    assert collect_sorted_rows(result_df) == [(1, 1), (2, 2)]


def test_separation_follows_path_out_of_large_group(frame):
    members_by_group = {
        0: range(-60, 1),
        **{node + 1: [node, node + 1] for node in range(5)},
    }
    result_df = separation(
        frame(MEMBERSHIP_SCHEMA, memberships(members_by_group)),
        "member",
        "grp",
        frame("member bigint", [(-60,)]),
    )
    assert collect_sorted_rows(result_df.filter("member >= 0")) == [
        (0, 1, -60),
        *((n, n + 1, n - 1) for n in range(1, 6)),
    ]


def test_separation_picks_shortest_path_and_smallest_predecessor(frame):
    members_by_group = {
        1: [5, 4, 3],
        2: [4, 8],
        3: [3, 8],
        4: [8, 9],
        5: [9, 1],
        6: [1, 8],
        7: [20, 21],
    }
    result_df = separation(
        frame(MEMBERSHIP_SCHEMA, memberships(members_by_group)),
        "member",
        "grp",
        frame("member bigint", [(5,)]),
    )
    expected = [
        (5, 0, None),
        (4, 1, 5),
        (3, 1, 5),
        (8, 2, 3),
        (9, 3, 8),
        (1, 3, 8),
        (20, None, None),
        (21, None, None),
    ]
    assert collect_sorted_rows(result_df) == in_order(expected)
