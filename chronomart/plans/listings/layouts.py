"""Compact storage layouts for nightly listing prices."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.arrays import array_sum, first_element, last_element
from chronomart.operators.dedup import last_per_key
from chronomart.operators.packing import (
    partition_and_sort_by_entity,
    pack_array,
    pack_map,
)
from chronomart.operators.scd2 import Dimension, GapPolicy, scd2_backfill
from chronomart.plans.layouts import compare_layouts
from chronomart.scratch import cached
from chronomart.sources.inputs import read_source
from chronomart.sources.tables import TableSpec
from chronomart.sources.warehouse import Warehouse

QUOTE_VALUES = ("price_cents", "is_available")

NESTED_NIGHTS = TableSpec(
    "listing_nights_nested",
    """listing_id bigint, first_night date, last_night date, night_count int,
    nights array<struct<night: date, price_cents: int, is_available: boolean>>""",
)
SORTED_NIGHTS = TableSpec(
    "listing_nights_sorted",
    "listing_id bigint, night date, price_cents int, is_available boolean",
    # Disable any session-level limit on rows per file, which could split a listing across files.
    write_options={"maxRecordsPerFile": "0"},
)
SHUFFLED_NIGHTS = replace(SORTED_NIGHTS, name="listing_nights_shuffled")


def listing_nights_compact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one row per listing, with its nights nested in an array."""
    table = Warehouse(spark, warehouse_dir).table(NESTED_NIGHTS)
    table.rebuild(_nest_by_listing(_read_latest_quotes(spark, source_dir)))
    return table.read()


def listing_nights_sorted_write(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one row per listing and night, keeping each listing in a single file, sorted by night."""
    table = Warehouse(spark, warehouse_dir).table(SORTED_NIGHTS)
    table.rebuild(
        partition_and_sort_by_entity(
            _read_latest_quotes(spark, source_dir), ["listing_id"], "night"
        )
    )
    return table.read()


def listing_price_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate prices per listing and month into a map from day of month to price."""
    quotes = _read_latest_quotes(spark, source_dir).withColumn(
        "month_start", F.trunc("night", "month")
    )
    monthly_prices = pack_map(
        quotes,
        ["listing_id", "month_start"],
        F.dayofmonth("night"),
        "price_cents",
        "prices",
    )
    prices = F.map_values("prices")
    return monthly_prices.withColumns(
        {
            "priced_nights": F.size(prices),
            "min_price_cents": F.array_min(prices),
            "max_price_cents": F.array_max(prices),
        }
    )


def listing_price_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run-length encode each listing's nights into contiguous ranges with the same price and availability."""
    dimension = Dimension(
        ["listing_id"], "night", QUOTE_VALUES, "start_night", "end_night"
    )
    night_count = F.datediff("end_night", "start_night") + 1
    return scd2_backfill(
        _read_latest_quotes(spark, source_dir),
        dimension,
        GapPolicy.SPLIT_ON_MISSED_PERIOD,
    ).select(
        "listing_id",
        "start_night",
        "end_night",
        night_count.alias("night_count"),
        *QUOTE_VALUES,
    )


def listing_cheapest_stays(
    spark: SparkSession, source_dir: str, stay_nights: int = 3
) -> DataFrame:
    """Find each listing's cheapest stay of consecutive available, priced nights, breaking ties by earliest check-in.

    The search slices each listing's nested array, avoiding a self-join or a window function.
    """
    bookable_nights = F.filter(
        "nights", lambda night: night["is_available"] & night["price_cents"].isNotNull()
    )
    stay = F.col("stay")
    check_in = first_element(stay)["night"]
    total_cents = array_sum(stay["price_cents"], "bigint")
    return (
        _nest_by_listing(_read_latest_quotes(spark, source_dir))
        .select("listing_id", bookable_nights.alias("bookable"))
        .select("*", F.posexplode("bookable").alias("position", "first"))
        .withColumn("stay", F.slice("bookable", F.col("position") + 1, stay_nights))
        .filter(
            (F.size(stay) == stay_nights)
            & (last_element(stay)["night"] == check_in + (stay_nights - 1))
        )
        .groupBy("listing_id")
        .agg(
            F.min(
                F.struct(total_cents.alias("total_cents"), check_in.alias("check_in"))
            ).alias("best"),
            F.count("*").alias("possible_stays"),
        )
        .select("listing_id", "best.check_in", "best.total_cents", "possible_stays")
    )


def listing_layout_sizes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the same data in nested, sorted flat and shuffled flat layouts, and compare their sizes.

    The shuffled layout simulates a sorted table losing its order in a join or another shuffle.
    """
    with cached(_read_latest_quotes(spark, source_dir)) as quotes:
        shuffle_key = F.xxhash64("listing_id", "night")
        layouts = {
            "nested": (NESTED_NIGHTS, _nest_by_listing(quotes)),
            "sorted_flat": (
                SORTED_NIGHTS,
                partition_and_sort_by_entity(quotes, ["listing_id"], "night"),
            ),
            "shuffled_flat": (
                SHUFFLED_NIGHTS,
                quotes.repartition(shuffle_key).sortWithinPartitions(shuffle_key),
            ),
        }
        return compare_layouts(Warehouse(spark, warehouse_dir), layouts)


def _read_latest_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest quote for each listing and night."""
    nights = read_source(spark, source_dir, "listing_nights")
    return last_per_key(nights, ["listing_id", "night"], ["updated_at"]).drop(
        "updated_at"
    )


def _nest_by_listing(quotes: DataFrame) -> DataFrame:
    return pack_array(
        quotes, ["listing_id"], "night", QUOTE_VALUES, "nights"
    ).withColumns(
        {
            "first_night": first_element("nights")["night"],
            "last_night": last_element("nights")["night"],
            "night_count": F.size("nights"),
        }
    )
