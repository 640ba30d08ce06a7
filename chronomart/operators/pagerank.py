"""PageRank over the member graph, with edges weighted by the number of shared groups.

The member-to-member graph is never materialized. Each group acts as an intermediate node: a member
contributes its score divided by its weighted degree to each of its groups and receives the sum of
their totals, so an iteration is linear in the number of memberships. A private, negatively weighted
node for each member cancels the self-loop that this would otherwise introduce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.operators.skew import HotKeys, lookup_join
from chronomart.scratch import materialize

# Checkpoint the scores at this interval to bound the query plan size and the cost of recomputation.
ITERATIONS_PER_CHECKPOINT = 4

_AGGREGATION_KEY = ("_pot", "_is_private")


def pagerank(
    memberships_df: DataFrame,
    member_col: str,
    group_col: str,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each member's ``score`` after ``iterations`` iterations from uniform scores. Scores sum to 1.

    ``memberships_df`` has one row per member and group, and both columns must have the same type.
    Members distribute their score to neighbors in proportion to the number of shared groups. Isolated
    members distribute theirs evenly across all members.
    """
    memberships_df = materialize(
        memberships_df.select(member_col, group_col), "memberships"
    )
    degrees_df = materialize(
        _compute_weighted_degrees(memberships_df, member_col, group_col), "strengths"
    )
    is_isolated = F.col("_strength") == 0
    num_members, num_isolated = degrees_df.agg(
        F.greatest(F.count("*"), F.lit(1)), F.count_if(is_isolated)
    ).first()
    connected_df = degrees_df.filter(~is_isolated)
    flows_df = materialize(
        _build_flow_weights(memberships_df, connected_df, member_col, group_col),
        "flows",
    )
    hot_members = HotKeys(flows_df, [member_col])
    hot_nodes = HotKeys(flows_df, _AGGREGATION_KEY)

    # The score every member receives regardless of its neighbors. Isolated members receive only this.
    base_score = 1 / num_members
    scores_df = connected_df.select(member_col, F.lit(base_score).alias("score"))
    for iteration in range(1, iterations + 1):
        base_score = (1 - damping + damping * num_isolated * base_score) / num_members
        node_totals_df = (
            lookup_join(
                flows_df,
                scores_df,
                [member_col],
                _AGGREGATION_KEY,
                "inner",
                hot=hot_members,
            )
            .groupBy(*_AGGREGATION_KEY)
            .agg(F.sum(F.col("score") / F.col("_strength")).alias("_held"))
        )
        scores_df = (
            lookup_join(
                flows_df,
                node_totals_df,
                _AGGREGATION_KEY,
                [member_col],
                "inner",
                hot=hot_nodes,
            )
            .groupBy(member_col)
            .agg(
                (base_score + damping * F.sum(F.col("_held") * F.col("_take"))).alias(
                    "score"
                )
            )
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores_df = materialize(scores_df, "scores")
    return scores_df.unionByName(
        degrees_df.filter(is_isolated).select(
            member_col, F.lit(base_score).alias("score")
        )
    )


def _compute_weighted_degrees(
    memberships_df: DataFrame, member_col: str, group_col: str
) -> DataFrame:
    """Compute each member's weighted degree (the sum of its edge weights) and group count."""
    peer_counts_df = memberships_df.groupBy(group_col).agg(
        (F.count("*") - 1).alias("_others")
    )
    return (
        lookup_join(memberships_df, peer_counts_df, [group_col], [member_col], "inner")
        .groupBy(member_col)
        .agg(F.sum("_others").alias("_strength"), F.count("*").alias("_groups"))
    )


def _build_flow_weights(
    memberships_df: DataFrame, degrees_df: DataFrame, member_col: str, group_col: str
) -> DataFrame:
    """Return one row per member and intermediate node, with the weight the member applies to the node's total."""

    def build_flows(df: DataFrame, node_col: str, weight: Column) -> DataFrame:
        is_private = F.lit(node_col == member_col).alias("_is_private")
        return df.select(
            member_col,
            "_strength",
            F.col(node_col).alias("_pot"),
            is_private,
            weight.alias("_take"),
        )

    joined_df = lookup_join(
        memberships_df, degrees_df, [member_col], [group_col], "inner"
    )
    return build_flows(joined_df, group_col, F.lit(1)).unionByName(
        build_flows(degrees_df, member_col, -F.col("_groups"))
    )
