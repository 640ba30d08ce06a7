"""Pair generation within groups, for results that need a per-pair metric.

Operators that only summarise an entity's neighbours (degrees, components, distances, centrality)
work directly on the memberships and do not use this module.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.operators.skew import lookup_join, shuffle_partitions
from chronomart.scratch import materialize

# A tile holds two blocks, so it yields at most about 250,000 pairs.
BLOCK_MEMBERS = 500


def estimate_group_sizes(
    df: DataFrame, group_cols: Sequence[str], member_cols: Sequence[str]
) -> DataFrame:
    """Estimate each group's distinct member count as ``size``, in one pass. Duplicate rows are allowed."""
    return df.groupBy(*group_cols).agg(
        F.approx_count_distinct(F.xxhash64(*member_cols), rsd=0.2).alias("size")
    )


def generate_member_pairs(
    members: DataFrame,
    group_cols: Sequence[str],
    member_cols: Sequence[str],
    group_sizes: DataFrame | None = None,
    block_size: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Return each unordered pair of a group's members once, as the structs ``subject`` and ``object``.

    Aggregate the result immediately, so that pairs are partially aggregated in the task that generates them.

    A group larger than ``block_size`` is hashed into blocks, and each pair of blocks forms one tile.
    No task holds more than one tile of a group at a time, and the tiles of a large group are
    distributed across the cluster. A smaller group is a single tile and is not replicated.

    Args:
        member_cols: Columns that uniquely identify a member within a group. The member that sorts
            higher by these columns (nulls first) is the subject.
        group_sizes: The output of :func:`estimate_group_sizes`, if it is cheaper to compute from a
            source other than ``members``. Affects only load balancing, never the result.
    """
    group_sizes = group_sizes or estimate_group_sizes(members, group_cols, member_cols)
    join_keys = [name for name in group_sizes.columns if name != "size"]
    size = F.col("size")
    # Materialize so that every task and every retry sees the same block counts.
    large_groups = materialize(
        group_sizes.filter(size > block_size).select(*join_keys, size.alias("_size")),
        "large-groups",
    )
    num_blocks = F.coalesce(F.ceil(F.col("_size") / block_size), F.lit(1))
    fields = [
        *member_cols,
        *(name for name in members.columns if name not in (*group_cols, *member_cols)),
    ]
    tile_key = F.struct(
        *group_cols,
        F.least("_block", "_other").alias("_low"),
        F.greatest("_block", "_other").alias("_high"),
    )
    tiles = (
        lookup_join(members, large_groups, join_keys, member_cols)
        .withColumn("_block", F.pmod(F.xxhash64(*member_cols), num_blocks))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .select(tile_key.alias("_tile"), F.struct(*fields, "_block").alias("_member"))
        # An explicit partition count stops AQE from coalescing these partitions based on their input size.
        .repartition(shuffle_partitions(members.sparkSession), "_tile")
        .groupBy("_tile")
        .agg(F.sort_array(F.collect_list("_member")).alias("_members"))
    )
    return (
        tiles.select(
            "_tile.*", "_members", F.posexplode("_members").alias("_lesser", "subject")
        )
        .withColumn("object", F.explode(F.slice("_members", 1, F.col("_lesser"))))
        .filter(
            (F.col("_low") == F.col("_high"))
            | (F.col("subject._block") != F.col("object._block"))
        )
        .select(
            *group_cols,
            *(
                F.col(name).dropFields("_block").alias(name)
                for name in ("subject", "object")
            ),
        )
    )
