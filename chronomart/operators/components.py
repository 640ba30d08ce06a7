"""Connected components of members that are transitively linked by shared groups."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.operators.skew import HotKeys, lookup_join
from chronomart.scratch import materialize


def build_star_edges(
    memberships: DataFrame,
    member_col: str,
    group_cols: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Build edges ``(a, b)`` from every member of a group to the group's smallest member.

    This gives the same connectivity as all pairs, with one edge per membership. ``hot`` identifies the
    skewed groups, which have very many members.
    """
    hubs = memberships.groupBy(*group_cols).agg(F.min(member_col).alias("b"))
    joined = lookup_join(memberships, hubs, group_cols, [member_col], "inner", hot=hot)
    return joined.select(F.col(member_col).alias("a"), "b")


def connected_components(
    nodes: DataFrame, node_col: str, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return each node's id, its ``component_id`` and the ``aggregates`` of its component.

    Node ids are distinct bigints, ``edges`` has the columns ``a`` and ``b``, and a component's id is
    its smallest node id. ``aggregates`` are computed over the columns of ``nodes``.

    Uses randomised graph contraction until no edges remain. Each iteration merges every node into a nearby
    node chosen by random rank, which removes a constant fraction of the nodes. The number of iterations is
    therefore logarithmic in a component's size, rather than proportional to its diameter.
    """
    mappings = []
    edges = _materialize_edges(edges)
    while not edges.isEmpty():
        symmetric_edges = edges.union(edges.select("b", "a"))
        mapping = materialize(
            _choose_representatives(symmetric_edges, seed=len(mappings)), "leaders"
        )
        mappings.append(mapping)
        hot_nodes = HotKeys(symmetric_edges, ["a"])
        edges = _relabel_nodes(
            edges.withColumn("_original", F.col("a")),
            "a",
            mapping,
            spread_by="b",
            hot=hot_nodes,
        )
        edges = _materialize_edges(
            _relabel_nodes(edges, "b", mapping, spread_by="_original", hot=hot_nodes)
        )

    labelled = nodes.withColumn("_label", F.col(node_col))
    if mappings:
        # Compose the mappings in reverse order to keep all but the final joins small.
        representatives = mappings.pop()
        for earlier_mapping in reversed(mappings):
            representatives = _relabel_nodes(
                earlier_mapping, "leader", representatives, spread_by="node"
            )
        labelled = materialize(
            _relabel_nodes(labelled, "_label", representatives, spread_by=node_col),
            "components",
        )
    components = labelled.groupBy("_label").agg(
        F.min(node_col).alias("component_id"), *aggregates
    )
    return lookup_join(
        labelled.select(node_col, "_label"), components, ["_label"], [node_col]
    ).drop("_label")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(
        canonical_edges.filter(F.col("a") != F.col("b")).distinct(), "links"
    )


def _relabel_nodes(
    df: DataFrame,
    node_col: str,
    representatives: DataFrame,
    spread_by: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Replace the nodes in ``node_col`` with their representatives, leaving unmatched nodes unchanged."""
    joined = lookup_join(
        df, representatives.toDF(node_col, "_leader"), [node_col], [spread_by], hot=hot
    )
    return joined.withColumn(node_col, F.coalesce("_leader", node_col)).drop("_leader")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a representative (``leader``) from its own component.

    Edges are partitioned by source node, and each task runs union-find on the edges in its partition.
    Rebalancing bounds partition size by splitting a high-degree node's edges; any split gives a correct result.
    """

    # A nested function is serialised with the task, so executors do not need this package installed.
    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        arrays = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not arrays:
            return
        endpoints, endpoint_ranks = np.split(np.hstack(arrays), 2)
        # Index the nodes in rank order, so that the smallest index in a tree is its representative.
        nodes, first_indices, node_indices = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        ranks = endpoint_ranks.ravel()[first_indices]
        rank_order = np.argsort(ranks)
        nodes = nodes[rank_order]
        ranks = ranks[rank_order]
        active_edges = np.argsort(rank_order)[node_indices.reshape(2, -1)]
        # Hook each root to its smallest neighbour and compress paths, until no edge connects two trees.
        roots = np.arange(len(nodes))
        while active_edges.size:
            np.minimum.at(roots, active_edges.max(axis=0), active_edges.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            active_edges = roots[active_edges]
            active_edges = active_edges[:, active_edges[0] != active_edges[1]]
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[roots], "rank": ranks[roots]}
        )

    return (
        edges.hint("rebalance", "a")
        .select(
            "a",
            "b",
            *(
                F.xxhash64(endpoint, F.lit(seed)).alias(f"{endpoint}_rank")
                for endpoint in "ab"
            ),
        )
        .mapInArrow(find_local_components, "node bigint, leader bigint, rank bigint")
        .groupBy("node")
        .agg(F.min_by("leader", "rank").alias("leader"))
    )
