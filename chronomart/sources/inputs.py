"""Schemas and readers for the raw source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_SCHEMAS = {
    "player_seasons": """
        player_name string, height string, college string, country string, draft_year string,
        draft_round string, draft_number string, season int, gp int, pts float, reb float,
        ast float, loaded_at timestamp_ntz""",
    "actor_films": """
        actorid string, actor string, year int, film string, votes int, rating float,
        filmid string""",
    "teams": """
        team_id bigint, abbreviation string, nickname string, city string, arena string,
        yearfounded int""",
    "games": """
        game_id bigint, game_date date, season int, home_team_id bigint, visitor_team_id bigint,
        pts_home int, pts_away int, home_team_wins int""",
    "game_details": """
        game_id bigint, player_id bigint, player_name string, team_id bigint,
        team_abbreviation string, start_position string, pts float, loaded_at timestamp_ntz""",
    "user_events": """
        event_id bigint, user_id bigint, event_type string, event_time timestamp_ntz,
        received_at timestamp_ntz, notification_id bigint, campaign_id bigint,
        button_shade string, device string, amount_cents bigint""",
    "raw_logs": """
        rec_id bigint, rcv_ts timestamp_ntz, src_host string, txn_id bigint, uid bigint,
        msg string""",
    "campaigns": "campaign_id bigint, campaign_name string, channel string, category string",
    "user_snapshots": """
        user_id bigint, snapshot_date date, email string, birthday date, favorite_food string,
        phone_os string, job_title string, country string, heart_rate int""",
    "crm_contacts": """
        contact_id bigint, user_id bigint, updated_at timestamp_ntz, full_name string,
        email string, phone string, birthday date, job_title string, country string,
        remarks string""",
    "user_deletions": "user_id bigint, requested_at timestamp_ntz, reason string",
    "user_dump_arrivals": "delivery_id bigint, snapshot_date date, arrived_at timestamp_ntz",
    "listing_nights": """
        listing_id bigint, night date, price_cents int, is_available boolean,
        updated_at timestamp_ntz""",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
}


def source_path(source_dir: str, table_name: str) -> str:
    """Return the path of a source table."""
    return f"{source_dir}/{table_name}.parquet"


def read_source(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read ``<source_dir>/<table_name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[table_name]).parquet(
        source_path(source_dir, table_name)
    )
