"""Exact top-k search by integer inner product, over a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

For each block of rows, the index stores one bitmap per component and bit position. A query's scores for
the whole block are summed from those bitmaps with AND, OR and XOR, and the top rows are selected by
scanning the sum from its most significant slice downward.

Queries are hash-partitioned into groups and index blocks into lanes, so neither side is broadcast. A *tile*
is one (group, lane) pair. It streams the lane's blocks and keeps only the query group, the current block
and each query's running top-k in memory.

In the kernels, a bit-sliced number is an array whose first axis is the bit position, least significant
first, and whose last axis is the 64-bit words of the bitmaps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronomart.llm.arrays import concat_ranges, run_offsets
from chronomart.operators.skew import SALTS_PER_PARTITION, shuffle_partitions
from chronomart.scratch import materialize

BLOCK_ROWS = 8192
# The index is replicated per query group. Memory caps the group size, and tiny groups do not justify a replica.
BLOCK_QUERIES = 32768
BLOCK_COMPONENTS = 2 << 20
SMALL_BATCH_QUERIES = 512
# Queries are scored in batches, sized so that one bit slice of all their terms fits in this many words.
WORDS_PER_BATCH = 1 << 16


def quantise(vectors: DataFrame, scale: float, column: str = "embedding") -> DataFrame:
    """Return ``vec_id`` and the integer ``components``, computed as ``floor(scale * x)``.

    Rows are dropped if the id or vector is null, if a component is null or not finite, or if the
    scaled norm is so large (about 3e9) that an inner product could overflow a bigint.
    """
    scaled = F.transform(column, lambda x: x.cast("double") * scale)
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull() & (squared_norm_bound < 2.0**63)
    )
    return valid_df.select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("components"),
    )


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Build bit-sliced index blocks from quantised vectors, without a shuffle.

    Each block contains its sorted ``vec_ids``, the per-component ``minima``, and the bit ``slices``
    of the components after subtracting those minima.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                block = batch[start : start + block_rows].sort_by("vec_id")
                matrix = _to_dense_matrix(block["components"])
                minima = matrix.min(axis=0)
                deltas = (matrix - minima).T
                bit_positions = range(max(1, int(deltas.max()).bit_length()))
                slices = np.stack(
                    [_pack_bitmaps((deltas >> bit) & 1) for bit in bit_positions]
                )
                yield pa.record_batch(
                    {
                        "vec_ids": [block["vec_id"].to_numpy()],
                        "minima": [minima],
                        "slices": [slices.tobytes()],
                    }
                )

    df = vectors.select("vec_id", "components")
    return materialize(
        df.mapInArrow(
            build_blocks, "vec_ids array<long>, minima array<long>, slices binary"
        ),
        "bit-slices",
    )


def top_k(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """Return each quantised query's top ``k`` rows as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Rows with the query's own id are excluded, and ties are broken by the smaller id. If there are fewer than
    ``k`` rows, all are returned. Shorter vectors are zero-padded. Duplicate index rows can be ranked more
    than once; queries are deduplicated by id, keeping the lexicographically smallest vector.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        for _, tile_rows in groupby(rows, lambda row: row["tile"].as_py()):
            if (tile_queries := next(tile_rows)["asked"]).is_valid:
                yield _search_tile(tile_queries.values, tile_rows, k)

    n_partitions = shuffle_partitions(index.sparkSession)
    queries = materialize(
        queries.groupBy("vec_id").agg(F.min("components").alias("components")),
        "queries",
    )
    n_queries, n_dims = queries.select(
        F.count("*"), F.max(F.size("components"))
    ).first()
    max_group_size = max(1, min(block_queries, BLOCK_COMPONENTS // max(n_dims or 1, k)))
    n_groups, n_lanes = compute_tile_grid(
        n_queries, index.count(), SALTS_PER_PARTITION * n_partitions, max_group_size
    )
    query_blocks = (
        queries.groupBy(F.pmod(F.hash("vec_id"), F.lit(n_groups)).alias("group"))
        .agg(F.collect_list(F.struct("vec_id", "components")).alias("asked"))
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(n_lanes - 1))))
    )
    index_blocks = index.select(
        "*",
        F.pmod(F.hash("vec_ids"), F.lit(n_lanes)).alias("lane"),
        F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))).alias("group"),
    )
    candidates = (
        query_blocks.unionByName(index_blocks, allowMissingColumns=True)
        .withColumn("tile", F.col("lane") * n_groups + F.col("group"))
        .repartitionById(n_partitions, "tile")
        .sortWithinPartitions("tile", F.isnull("asked"))
        .mapInArrow(search_partition, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def compute_tile_grid(
    n_queries: int, n_blocks: int, n_tiles: int, max_group_size: int = BLOCK_QUERIES
) -> tuple[int, int]:
    """Return the group and lane counts that give about ``n_tiles`` tiles.

    The index is shuffled once per group and the queries once per lane, so the grid is kept as close
    to square as ``max_group_size`` allows.
    """
    n_groups = max(
        1,
        math.ceil(n_queries / max_group_size),
        min(math.isqrt(n_tiles), n_queries // SMALL_BATCH_QUERIES),
    )
    return n_groups, max(1, min(n_blocks, n_tiles // n_groups))


def _search_tile(
    queries: pa.Array, blocks: Iterator[pa.StructScalar], k: int
) -> pa.RecordBatch:
    top_hits = np.empty((3, 0), np.int64)
    for block in blocks:
        vec_ids, minima = (
            block[name].values.to_numpy() for name in ("vec_ids", "minima")
        )
        top_hits = _top_k_per_query(
            np.hstack(
                [
                    top_hits,
                    _search_block(vec_ids, minima, block["slices"].as_py(), queries, k),
                ]
            ),
            k,
        )
    return pa.record_batch(list(top_hits), ["query_id", "vec_id", "score"])


def _top_k_per_query(candidates: np.ndarray, k: int) -> np.ndarray:
    """Keep each query's top ``k`` candidates. Each array column is one (query id, vector id, score)."""
    query_ids, vec_ids, scores = candidates
    order = np.lexsort((vec_ids, -scores, query_ids))
    counts = np.diff(run_offsets(query_ids[order]))
    return candidates[:, order[concat_ranges(np.zeros_like(counts), counts) < k]]


def _search_block(
    vec_ids: np.ndarray,
    minima: np.ndarray,
    slice_bytes: bytes,
    queries: pa.Array,
    k: int,
) -> np.ndarray:
    slices = np.frombuffer(slice_bytes, np.uint64).reshape(
        -1, len(minima), math.ceil(len(vec_ids) / 64)
    )
    # Negative weights use the bitwise complement of their component; the last term is zero, for padding.
    terms = np.concatenate([slices, ~slices, np.zeros_like(slices[:, :1])], axis=1)
    query_ids = queries.field("vec_id").to_numpy()
    weights = _to_dense_matrix(queries.field("components"), len(minima))
    score_offsets = weights @ minima + weights.clip(max=0).sum(axis=1) * (
        2 ** len(slices) - 1
    )
    hits = []
    batch_size = max(1, WORDS_PER_BATCH // slices[0].size)
    for start in range(0, len(weights), batch_size):
        batch = slice(start, start + batch_size)
        sums = _weighted_sums(terms, weights[batch])
        query_idx, row_idx = _select_top_k_rows(
            sums, _pack_bitmaps(vec_ids != query_ids[batch, None]), k
        )
        # Decode modulo 2 ** 64, which is exact because the true score fits in an int64.
        bits = (
            sums[:64, query_idx, row_idx // 64] >> (row_idx % 64).astype(np.uint64)
        ) & 1
        raw_scores = (
            (bits << np.arange(len(bits), dtype=np.uint64)[:, None])
            .sum(axis=0)
            .view(np.int64)
        )
        hits.append(
            [
                query_ids[batch][query_idx],
                vec_ids[row_idx],
                raw_scores + score_offsets[batch][query_idx],
            ]
        )
    return np.hstack(hits)


def _weighted_sums(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute weighted sums by shift-and-add: for each weight bit, highest first, add the terms it selects."""
    n_queries, n_dims = weights.shape
    total = zero = np.zeros((1, n_queries, terms.shape[-1]), np.uint64)
    for bit in reversed(range(int(np.abs(weights).max()).bit_length())):
        is_bit_set = (np.abs(weights) >> bit) & 1
        term_indices = np.sort(
            np.where(
                is_bit_set, np.arange(n_dims) + n_dims * (weights < 0), 2 * n_dims
            ),
            axis=1,
        )
        addends = terms.take(
            term_indices.T[: max(1, is_bit_set.sum(axis=1).max())], axis=1
        )
        while (n_addends := addends.shape[1]) > 1:
            if n_addends % 2:
                addends = np.concatenate(
                    [addends, np.zeros_like(addends[:, :1])], axis=1
                )
            addends = _add_bit_sliced(*np.split(addends, 2, axis=1))
        total = _add_bit_sliced(np.concatenate([zero, total]), addends[:, 0])
    return total


def _add_bit_sliced(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced numbers using ripple-carry addition."""
    shorter, longer = sorted((left, right), key=len)
    total = np.empty((len(longer) + 1, *longer.shape[1:]), np.uint64)
    carry = total[-1]
    carry[:] = 0
    for bit, longer_slice in enumerate(longer):
        shorter_slice = shorter[bit] if bit < len(shorter) else np.uint64(0)
        half_sum = longer_slice ^ shorter_slice
        np.bitwise_xor(half_sum, carry, out=total[bit])
        carry &= half_sum
        carry |= longer_slice & shorter_slice
    return total


def _select_top_k_rows(
    sums: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) indices of the ``k`` largest sums for each query."""
    selected, tied = np.zeros_like(eligible), eligible
    for bit_slice in sums[::-1]:
        candidates = selected | (tied & bit_slice)
        exceeds_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, candidates)
        tied = tied & np.where(exceeds_k, bit_slice, ~bit_slice)
    # Rows still tied have exactly the k-th score. They are sorted by id, so take the first ones to break the tie.
    selected, tied = np.unpackbits(
        np.stack([selected, tied]).view(np.uint8), axis=-1, bitorder="little"
    ).view(bool)
    return np.nonzero(
        selected
        | (tied & (selected.sum(axis=1, keepdims=True) + tied.cumsum(axis=1) <= k))
    )


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(flags), 64 * math.ceil(flags.shape[1] / 64)), bool)
    padded[:, : flags.shape[1]] = flags
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def _to_dense_matrix(vectors: pa.Array, n_dims: int | None = None) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``n_dims``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), n_dims or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :n_dims]
