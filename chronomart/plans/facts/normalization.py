"""Normalize wide box-score lines into a narrow fact table and a dimension with stable surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronomart.operators.calendar import arrival_window_conditions
from chronomart.operators.skew import lookup_join
from chronomart.plans.graph.box_scores import LINE_KEY, get_new_or_updated_lines
from chronomart.scratch import materialize
from chronomart.sources.entity_tables import EntityTable
from chronomart.sources.inputs import read_source
from chronomart.sources.tables import TableSpec
from chronomart.sources.warehouse import Warehouse

MEMBER_ATTRIBUTES = ("player_name", "team_id", "team_abbreviation")

# Each load reserves KEYS_PER_LOAD surrogate keys and numbers new members in KEY_STRIPES independent hash buckets.
KEYS_PER_LOAD = 10**12
KEY_STRIPES = 4096

MEMBERS = TableSpec(
    "box_score_members",
    """member_key bigint, member_load int, player_id bigint, player_name string, team_id bigint,
    team_abbreviation string""",
    entity=["member_key"],
    key=["member_key"],
)
# Together, the unique key and not-null constraints ensure each line matches exactly one dimension member.
BOX_SCORE_FACTS = TableSpec(
    "box_score_facts",
    "game_id bigint, player_id bigint, member_key bigint, start_position string, pts float, loaded_at timestamp_ntz",
    entity=LINE_KEY,
    key=LINE_KEY,
    required=["member_key"],
)


def facts_normalize(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_cutoffs: Sequence[date] = (date(2022, 1, 1),),
) -> DataFrame:
    """Store box-score facts with a surrogate key for player, name and team; return them joined to the dimension.

    Runs one load for the lines loaded before each cutoff and a final load for the rest, numbered from 1.
    Each load only inserts new dimension members, with keys above those of earlier loads, and upserts
    new or corrected facts.
    """
    details = read_source(spark, source_dir, "game_details")
    member_table, fact_table = map(
        Warehouse(spark, warehouse_dir).entities, (MEMBERS, BOX_SCORE_FACTS)
    )
    for load_id, is_in_batch in enumerate(
        arrival_window_conditions("loaded_at", load_cutoffs), start=1
    ):
        insert_new_members(member_table, details.filter(is_in_batch), load_id)
        lines = materialize(
            _with_member_struct(
                get_new_or_updated_lines(details.filter(is_in_batch), fact_table)
            ),
            "new-lines",
        )
        key_lookup = _with_member_struct(member_table.read()).select(
            "member", "member_key"
        )
        fact_table.update(lookup_join(lines, key_lookup, ["member"], ["game_id"]))
    return lookup_join(
        fact_table.read(),
        member_table.read().drop("player_id"),
        ["member_key"],
        ["game_id"],
    ).select(
        *LINE_KEY,
        "member_key",
        "member_load",
        *MEMBER_ATTRIBUTES,
        "start_position",
        "pts",
    )


def insert_new_members(
    member_table: EntityTable, lines: DataFrame, load_id: int
) -> None:
    """Assign surrogate keys to the new dimension members in ``lines`` and insert them."""
    existing_members = _with_member_struct(member_table.read())
    (max_key,) = (
        existing_members.filter(F.col("member_load") == load_id)
        .agg(F.max("member_key"))
        .first()
    )
    bucket = F.pmod(F.xxhash64("member"), F.lit(KEY_STRIPES))
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy("member")).cast("bigint")
    )
    surrogate_key = (
        (max_key or load_id * KEYS_PER_LOAD) + row_number * KEY_STRIPES + bucket
    )
    new_members = (
        _with_member_struct(lines)
        .select("member")
        .distinct()
        .join(existing_members, "member", "left_anti")
    )
    member_table.update(
        new_members.select(
            surrogate_key.alias("member_key"),
            F.lit(load_id).alias("member_load"),
            "member.*",
        )
    )


def _with_member_struct(df: DataFrame) -> DataFrame:
    """Add the member columns as a single struct, for use as a null-safe join key."""
    return df.withColumn("member", F.struct("player_id", *MEMBER_ATTRIBUTES))
