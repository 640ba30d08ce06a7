"""Salted joins for skewed data, where a few keys hold most of the rows.

Adaptive query execution (AQE) splits a skewed join only if a plain shuffle feeds each side, which is
not the case when the dimension has just been deduplicated or aggregated by the join key. These joins
apply salting explicitly, and only to the hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.scratch import cached

# A hot key is salted so that each salt holds about a quarter of an average shuffle partition.
SALTS_PER_PARTITION = 4
MIN_ROWS_PER_SALT = 100
# Keys are counted in hash buckets this many times smaller than a salt, so that few cold keys share a hot bucket.
BUCKETS_PER_SALT = 16

# Salt columns for raw Parquet rows: they distinguish even exact duplicates and are stable across retries.
FILE_POSITION = ("_metadata.file_name", "_metadata.row_index")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


class HotKeys:
    """The skewed keys of ``rows``, counted lazily on first use and then cached."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows = rows
        self._keys = keys
        self._pieces = SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)

    @cached_property
    def shards(self) -> dict[int, int]:
        """The number of salts that each hot bucket of keys needs, largest bucket first.

        A single scan counts the rows in a fixed number of hash buckets, so the shuffle stays small
        regardless of key cardinality. A bucket is hot if it holds more than 1/n of the rows, so fewer
        than n can be hot, where n is derived from the number of shuffle partitions. Null is treated
        like any other key.
        """
        buckets, counts = (
            self._rows.groupBy(self._bucket(self._keys))
            .count()
            .toArrow()
            .to_pydict()
            .values()
        )
        rows_per_salt = max(sum(counts) / self._pieces, MIN_ROWS_PER_SALT)
        hot_buckets = sorted(
            (
                (count, bucket)
                for bucket, count in zip(buckets, counts)
                if count > rows_per_salt
            ),
            reverse=True,
        )
        return {
            bucket: math.ceil(count / rows_per_salt) for count, bucket in hot_buckets
        }

    def shard_count(self, keys: Sequence[str]) -> Column:
        """Return the number of salts for the key in the columns ``keys``: 1 unless its bucket is hot."""
        bucket = self._bucket(keys)
        salts_by_bucket = F.create_map(
            *(F.lit(value) for entry in self.shards.items() for value in entry)
        )
        return F.when(bucket.isin(*self.shards), salts_by_bucket[bucket]).otherwise(1)

    def _bucket(self, keys: Sequence[str]) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS_PER_SALT * self._pieces))


def lookup_join(
    many: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Equi-join the possibly skewed ``many`` to a ``lookup`` table that has few rows per key.

    The result is the same as that of a plain join. If ``lookup`` is within the broadcast threshold,
    Spark broadcasts it and ``many`` is not shuffled at all. Otherwise, the rows of each hot key in
    ``many`` are salted, and its rows in ``lookup`` are replicated across the salts.

    Args:
        keys: The join keys, with the same names and types on both sides.
        spread_by: Columns of ``many`` that vary within a key. The salt is their hash, so a retried
            task sends every row to the same partition.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        condition: An additional join condition, on columns whose names exist on only one side.
        hot: The hot keys, if they are cheaper to count from another source; defaults to those of
            ``many``. Affects only load balancing, never the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would keep the copies made for hot keys")
    if any(many.schema[name].dataType != lookup.schema[name].dataType for name in keys):
        raise ValueError("the join columns must have the same types on both sides")
    hot = hot or HotKeys(many, keys)
    join_keys = list(keys)
    if not is_broadcastable(lookup) and hot.shards:
        num_salts = hot.shard_count(keys)
        many, lookup = _add_salt(many, num_salts, spread_by), _replicate_across_salts(
            lookup, num_salts
        )
        join_keys.append("_shard")
    lookup_aliases = {name: f"_their_{name}" for name in join_keys}
    join_conditions = [
        F.col(name) == F.col(alias) for name, alias in lookup_aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return many.join(
        lookup.withColumnsRenamed(lookup_aliases), join_conditions, how
    ).drop("_shard", *lookup_aliases.values())


@contextmanager
def repeated_lookups(
    many: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Yield a function of ``lookup`` and ``how`` that joins like :func:`lookup_join`, for use in a loop.

    ``many`` is salted, shuffled and sorted once and then cached, so each join shuffles only its ``lookup``.
    """
    if is_broadcastable(many):
        yield lambda lookup, how: many.join(lookup, list(keys), how)
        return
    hot = HotKeys(many, keys)
    join_keys = [*keys, "_shard"]
    num_salts = hot.shard_count(keys) if hot.shards else F.lit(1)
    salted_df = _add_salt(many, num_salts, spread_by).repartition(
        shuffle_partitions(many.sparkSession), *join_keys
    )
    with cached(salted_df.sortWithinPartitions(*join_keys)) as cached_df:
        yield lambda lookup, how: cached_df.join(
            _replicate_across_salts(lookup, num_salts), join_keys, how
        ).drop("_shard")


def _add_salt(
    rows: DataFrame, num_salts: Column, spread_by: Sequence[str]
) -> DataFrame:
    return rows.withColumn(
        "_shard", F.pmod(F.xxhash64(*spread_by), num_salts).cast("int")
    )


def _replicate_across_salts(rows: DataFrame, num_salts: Column) -> DataFrame:
    return rows.withColumn("_shard", F.explode(F.sequence(F.lit(0), num_salts - 1)))
