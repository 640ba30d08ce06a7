"""Group members of multiple large groups into cohorts, to avoid enumerating every pair of members.

A cohort is the set of members with the same large groups and the same side in each. Its members co-occur
with all other members in the same way, so it is enough to pair the cohorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.operators.skew import lookup_join
from chronomart.scratch import materialize


class Cohorts:
    """Cohorts built from ``memberships``, which has one row per ``member`` and large ``group``, with a ``side``.

    Attributes:
        members: The ``cohort`` of each ``member`` of multiple large groups. A cohort's id is its smallest member.
        cohorts: The ``size`` of each ``cohort``, and its ``seats``: a sorted array of (group, side) structs.
    """

    def __init__(self, memberships: DataFrame):
        group_sides = F.sort_array(F.collect_list(F.struct("group", "side")))
        multi_group_members = (
            memberships.groupBy("member")
            .agg(group_sides.alias("seats"))
            .filter(F.size("seats") > 1)
        )
        multi_group_members = materialize(multi_group_members, "regulars")
        cohorts = multi_group_members.groupBy("seats").agg(
            F.min("member").alias("cohort"), F.count("*").alias("size")
        )
        self.cohorts = materialize(cohorts, "cohorts")
        self.members = lookup_join(
            multi_group_members, self.cohorts, ["seats"], ["member"], "inner"
        ).select("member", "cohort")

    def meetings(self) -> DataFrame:
        """Count shared groups per ``cohort``, ``other`` cohort (or itself) with its ``size``, and ``same_side``."""
        cohort_groups = self.cohorts.select("cohort", "size", F.inline("seats"))
        other_groups = cohort_groups.withColumnsRenamed(
            {"cohort": "other", "side": "other_side"}
        )
        same_side = F.coalesce(F.col("side") == F.col("other_side"), F.lit(False))
        return (
            lookup_join(
                cohort_groups.drop("size"), other_groups, ["group"], ["cohort"], "inner"
            )
            .groupBy("cohort", "other", "size", same_side.alias("same_side"))
            .agg(F.count("*").alias("meetings"))
        )
