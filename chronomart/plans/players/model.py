"""Schema and snapshot builders for the cumulative players table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.functions.arrays import last_element
from chronomart.functions.tiers import TIER_LABELS, classify_tier
from chronomart.operators import cumulative
from chronomart.operators.cumulative import AttributePolicy, CumulativeTableSpec
from chronomart.operators.dedup import distinct_by_entity
from chronomart.sources.tables import TableSpec

# Default season range for a backfill.
FIRST_SEASON = 1996
LAST_SEASON = 2022

# Points per game above which a player is classified as star, good or average.
SCORING_THRESHOLDS = (20, 15, 10)

PLAYER_ATTRIBUTES = (
    "height",
    "college",
    "country",
    "draft_year",
    "draft_round",
    "draft_number",
)
SEASON_MEASURES = ("gp", "pts", "reb", "ast")

PLAYERS = TableSpec(
    "players",
    """player_name string, height string, college string, country string, draft_year string,
    draft_round string, draft_number string,
    season_stats array<struct<season: int, gp: int, pts: float, reb: float, ast: float>>,
    scoring_class string, years_since_last_season int, current_season int, is_active boolean""",
    partition_by="current_season",
    entity=["player_name"],
    key=("player_name", "current_season"),
    labels={"scoring_class": TIER_LABELS},
)
# A separate table, since a backfill has different semantics: histories start at its first season and attributes are static.
BACKFILLED_PLAYERS = replace(PLAYERS, name="backfilled_players")


def scoring_class(points: Column) -> Column:
    """Return the scoring class for a season's points per game."""
    return classify_tier(points, SCORING_THRESHOLDS)


def season_entries(seasons: DataFrame, attributes: bool = True) -> DataFrame:
    """Deduplicate source rows into single-season entries. ``attributes=False`` prunes the attribute columns."""
    attribute_cols = PLAYER_ATTRIBUTES if attributes else ()
    projected = seasons.select(
        "player_name", "season", *attribute_cols, *SEASON_MEASURES
    )
    return distinct_by_entity(projected, ["player_name"]).select(
        "player_name",
        *attribute_cols,
        F.array(F.struct("season", *SEASON_MEASURES)).alias("season_stats"),
        F.col("season").alias("current_season"),
    )


def check_entries(entries: DataFrame) -> None:
    """Check the entries against the table's key and label constraints. Valid entries always yield valid snapshots."""
    PLAYERS.check(_with_scoring_status(entries))


def build_snapshot(
    seasons: DataFrame, season: int, attributes: bool = True
) -> DataFrame:
    """Build the snapshot for ``season`` directly from the source rows."""
    entries = season_entries(seasons.filter(F.col("season") <= season), attributes)
    return _with_scoring_status(
        cumulative.build_snapshot_at(entries, _build_cumulation(entries), season)
    )


def rebase_snapshots(snapshots: DataFrame, first: int) -> DataFrame:
    """Return the snapshots from ``first`` onward, with earlier season stats dropped and scoring status recomputed."""
    recent_stats = F.filter("season_stats", lambda stats: stats["season"] >= first)
    return _with_scoring_status(
        snapshots.filter(F.col("current_season") >= first).withColumn(
            "season_stats", recent_stats
        )
    )


def next_snapshot(previous_snapshot: DataFrame, entries: DataFrame) -> DataFrame:
    """Build the next snapshot from ``previous_snapshot`` and the new season's :func:`season_entries`."""
    return _with_scoring_status(
        cumulative.build_next_snapshot(
            previous_snapshot, entries, _build_cumulation(entries)
        )
    )


def build_cumulative_snapshots(
    seasons: DataFrame, last: int, attributes: bool = True
) -> DataFrame:
    """Build all snapshots through ``last``, with the same result as loading each season incrementally."""
    entries = season_entries(seasons.filter(F.col("season") <= last), attributes)
    return _with_scoring_status(
        cumulative.backfill(
            entries, _build_cumulation(entries), last, source_rows=seasons.count()
        )
    )


def build_backfill_snapshots(
    seasons: DataFrame, first: int, last: int, attributes: bool = True
) -> DataFrame:
    """Build the snapshots from ``first`` through ``last``, with static attributes for each player.

    Each attribute takes its maximum value across all seasons. Seasons before ``first`` are excluded from
    the history, so players seen only before then have null ``years_since_last_season`` and ``is_active``.
    """
    entries = season_entries(seasons, attributes)
    snapshots = cumulative.backfill(
        entries,
        _build_cumulation(entries),
        last,
        first,
        AttributePolicy.GREATEST,
        seasons.count(),
    )
    return _with_scoring_status(snapshots)


def _build_cumulation(entries: DataFrame) -> CumulativeTableSpec:
    attribute_cols = [name for name in PLAYER_ATTRIBUTES if name in entries.columns]
    return CumulativeTableSpec(
        ["player_name"], "current_season", "season_stats", attribute_cols
    )


def _with_scoring_status(snapshots: DataFrame) -> DataFrame:
    latest_stats = last_element("season_stats")
    years_since_last_season = F.col("current_season") - latest_stats["season"]
    return snapshots.withColumns(
        {
            "scoring_class": scoring_class(latest_stats["pts"]),
            "years_since_last_season": years_since_last_season,
            "is_active": years_since_last_season == 0,
        }
    )
