"""Degrees of separation between members that are linked by shared groups."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.operators.skew import repeated_lookups
from chronomart.scratch import new_scratch_path, materialize

# Prune visited members from the memberships whenever the unvisited count has shrunk by this factor.
SHRINK_FACTOR = 4


def separation(
    memberships: DataFrame, member_col: str, group_col: str, sources: DataFrame
) -> DataFrame:
    """Return each member's distance in ``hops`` from the nearest of ``sources`` and its predecessor ``via``.

    ``via`` is the smallest adjacent member that is one hop closer. Both are null for unreachable members.
    ``memberships`` should be a materialized table with one row per member and group, and ``sources``
    must be distinct members of it.

    Runs a breadth-first search with no depth limit. Each hop goes from members to their groups and on
    to those groups' members, so the cost is linear in group size rather than quadratic. Each hop is
    written once, which truncates lineage, and the late hops of a long path read only what is left to search.
    The memberships stay partitioned by member and by group, so a hop shuffles only the rows it reaches.
    """
    members = memberships.select(member_col).distinct()
    discovered = sources.select(
        member_col, F.lit(None).cast(sources.schema[member_col].dataType).alias("via")
    )
    base_path = new_scratch_path(memberships.sparkSession, "separation")
    reader = memberships.sparkSession.read.schema(
        discovered.withColumn("hops", F.lit(0)).schema
    ).option("basePath", base_path)

    def read_hops(*hop_counts: int) -> DataFrame:
        return reader.parquet(
            *(f"{base_path}/hops={hops}" for hops in hop_counts if hops >= 0)
        )

    def prepare_joins(df: DataFrame) -> list[Callable[[DataFrame, str], DataFrame]]:
        directions = (member_col, group_col), (group_col, member_col)
        return [
            stack.enter_context(repeated_lookups(df, [join_key], [salt_col]))
            for join_key, salt_col in directions
        ]

    unvisited_count = search_space_size = members.count()
    with ExitStack() as stack:
        join_by_member, join_by_group = prepare_joins(memberships)
        for hops in count():
            discovered.write.parquet(f"{base_path}/hops={hops}")
            frontier = read_hops(hops).select(member_col)
            frontier_size = frontier.count()
            if frontier_size in (0, unvisited_count):
                break
            if unvisited_count * SHRINK_FACTOR <= search_space_size:
                visited = read_hops(*range(hops)).select(member_col)
                remaining, search_space_size = (
                    materialize(
                        join_by_member(visited, "left_anti"), "open-memberships"
                    ),
                    unvisited_count,
                )
                stack.close()
                join_by_member, join_by_group = prepare_joins(remaining)
            unvisited_count -= frontier_size
            frontier_groups = (
                join_by_member(frontier, "left_semi")
                .groupBy(group_col)
                .agg(F.min(member_col).alias("via"))
            )
            # The graph is undirected, so any visited neighbour was reached in the last two hops.
            discovered = (
                join_by_group(frontier_groups, "inner")
                .groupBy(member_col)
                .agg(F.min("via").alias("via"))
                .join(read_hops(hops - 1, hops).drop("via"), member_col, "left")
                .filter(F.col("hops").isNull())
                .drop("hops")
            )
    return members.join(reader.parquet(base_path), member_col, "left").select(
        member_col, "hops", "via"
    )
