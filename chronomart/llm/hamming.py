"""Hamming-distance similarity join on 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into partitions and give partition ``i`` a threshold ``t[i] >= -1``, such that the sum of
``t[i] + 1`` is the distance plus one. Two fingerprints within the distance then differ by at most
``t[i]`` bits in some partition (Qin et al., 2018). Thresholds are allocated per fingerprint, to avoid
probing the partitions in which its key is frequent. The allocation affects only the cost.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.llm.arrays import (
    bounded_slices,
    extend_hashes,
    concat_ranges,
    row_sums,
    run_offsets,
)
from chronomart.operators.skew import lookup_join, shuffle_partitions
from chronomart.scratch import materialize

FINGERPRINT_BITS = 64
# Exact histograms cover segments of at most this many bits; a partition's segments are assumed independent.
SEGMENT_BITS = 16
# Shuffling and sorting one probe costs about as much as verifying this many candidates.
PROBE_COST = 200
# A bucket with more fingerprints or probes than this is split into tiles across several tasks.
TILE_ROWS = 4096
CANDIDATES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class BitPartition:
    """A subset of the fingerprint bits, identified by bit position."""

    places: tuple[int, ...]

    def keys(self, bits: np.ndarray) -> np.ndarray:
        """Pack this partition's bits into one integer key per row of a bit matrix."""
        return bits[:, self.places] @ (
            np.uint64(1) << np.arange(len(self.places), dtype=np.uint64)
        )

    def segments(self) -> list[BitPartition]:
        chunks = np.array_split(self.places, math.ceil(len(self.places) / SEGMENT_BITS))
        return [BitPartition(tuple(chunk.tolist())) for chunk in chunks]

    def flips(self, distance: int) -> Iterator[int]:
        """Generate the XOR masks that flip exactly ``distance`` bits of a key."""
        return map(
            sum,
            itertools.combinations(
                [1 << position for position in range(len(self.places))], distance
            ),
        )


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_partitions: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` has distinct bigints in ``fingerprint`` and is scanned several times. Each task reduces
    its verified pairs to a spanning forest, so a tile of a dense cluster yields fewer edges than it has
    rows. ``n_partitions`` defaults to the number of bit partitions that is cheapest for the row count.
    """
    fingerprints = fingerprints.select("fingerprint")
    n_fingerprints, cooccurrence = _compute_bit_statistics(fingerprints)
    partitions = group_correlated_bits(
        n_fingerprints,
        cooccurrence,
        n_partitions or choose_partition_count(n_fingerprints, max_distance),
    )
    # The broadcast holds at most 2 ** SEGMENT_BITS counts per segment and distance, regardless of row count.
    histograms_bc = fingerprints.sparkSession.sparkContext.broadcast(
        _build_distance_histograms(fingerprints, partitions, max_distance)
    )

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, bits = batch["fingerprint"].to_numpy(), _to_bit_matrix(batch)
            costs = [
                _estimate_probe_costs(
                    partition, bits, histograms_bc.value, n_fingerprints
                )
                for partition in partitions
            ]
            for partition_idx, (partition, thresholds) in enumerate(
                zip(partitions, allocate_thresholds(costs)[0])
            ):
                keys = partition.keys(bits)
                yield _build_bucket_entries(partition_idx, keys, values, is_probe=False)
                for distance in range(thresholds.max(initial=-1) + 1):
                    should_probe = thresholds >= distance
                    for mask in partition.flips(distance):
                        yield _build_bucket_entries(
                            partition_idx,
                            keys[should_probe] ^ np.uint64(mask),
                            values[should_probe],
                            is_probe=True,
                        )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in _rebatch_by_tile(batches):
            a, b = _find_verified_edges(
                *(column.to_numpy() for column in tiles.columns), max_distance
            )
            yield pa.record_batch({"a": a, "b": b})

    entries = materialize(
        fingerprints.mapInArrow(
            generate_entries, "bucket long, is_probe boolean, fingerprint long"
        ),
        "probes",
    )
    return (
        _assign_tiles(entries, tile_rows)
        .repartition(shuffle_partitions(entries.sparkSession), "tile")
        .sortWithinPartitions("tile", "is_probe")
        .mapInArrow(verify_candidates, "a long, b long")
    )


def group_correlated_bits(
    n_fingerprints: int, cooccurrence: np.ndarray, n_partitions: int
) -> list[BitPartition]:
    """Build each partition greedily by adding the bits most correlated with those already in it.

    ``cooccurrence[i, j]`` counts the fingerprints that have both bits set. Concentrating the skew in a few
    partitions keeps the others selective, which threshold allocation then exploits.
    """
    joint_probs = cooccurrence / max(n_fingerprints, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal().clip(1e-12))
    abs_correlation = np.abs(covariance / np.outer(stddev, stddev))
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for width in map(len, np.array_split(unassigned, n_partitions)):
        selected: list[int] = []
        while len(selected) < width:
            selected.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, selected or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(BitPartition(tuple(selected)))
    return partitions


def allocate_thresholds(costs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost thresholds by partition and query, and their cost, using dynamic programming.

    ``costs[i][t + 1, q]`` is the cost of threshold ``t`` for query ``q`` in partition ``i``, for ``t`` from -1
    to the maximum distance.
    """
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        # Try every split of `budget` units between this partition and the preceding ones.
        options = [
            cost[: budget + 1] + min_costs[budget::-1]
            for budget in range(len(min_costs))
        ]
        backpointers.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    remaining = np.full(min_costs.shape[1], len(min_costs) - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[remaining, np.arange(len(remaining))])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1, min_costs[-1]


def choose_partition_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Fewer, wider partitions need more probes but yield fewer false positives, so they suit larger tables.
    """

    def estimate_cost(n_partitions: int) -> float:
        width = FINGERPRINT_BITS // n_partitions
        probe_counts = np.cumsum(
            [0, *(math.comb(width, distance) for distance in range(max_distance + 1))]
        )
        return allocate_thresholds(
            [probe_counts[:, None] * (PROBE_COST + n_fingerprints / 2**width)]
            * n_partitions
        )[1].item()

    return min(range(1, min(max_distance + 1, FINGERPRINT_BITS) + 1), key=estimate_cost)


def _to_bit_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.unpackbits(
        batch["fingerprint"].to_numpy().view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def _sum_bit_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``count_fn``, which maps a bit matrix to a vector of ``size`` counts, over all rows."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (count_fn(_to_bit_matrix(batch)) for batch in batches),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch({"place": np.flatnonzero(sums), "n": sums[sums != 0]})

    sparse_sums = (
        fingerprints.mapInArrow(compute_partial_sums, "place long, n long")
        .groupBy("place")
        .sum("n")
        .toArrow()
    )
    sums = np.zeros(size, np.int64)
    sums[sparse_sums[0].to_numpy()] = sparse_sums[1].to_numpy()
    return sums


def _compute_bit_statistics(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    def count_cooccurrences(bits: np.ndarray) -> np.ndarray:
        float_bits = bits.astype(np.float64)
        return np.append(float_bits.T @ float_bits, len(bits)).astype(np.int64)

    sums = _sum_bit_counts(
        fingerprints, count_cooccurrences, FINGERPRINT_BITS * FINGERPRINT_BITS + 1
    )
    return int(sums[-1]), sums[:-1].reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)


def _build_distance_histograms(
    fingerprints: DataFrame, partitions: Sequence[BitPartition], max_distance: int
) -> dict:
    """Build a table per segment whose ``[d, v]`` entry counts the fingerprints with a key exactly ``d`` bits from ``v``."""
    segments = [segment for partition in partitions for segment in partition.segments()]

    def count_segment_keys(bits: np.ndarray) -> np.ndarray:
        keys = [segment.keys(bits).astype(np.int64) for segment in segments]
        return np.concatenate(
            [np.bincount(values, minlength=1 << SEGMENT_BITS) for values in keys]
        )

    histograms = _sum_bit_counts(
        fingerprints, count_segment_keys, len(segments) << SEGMENT_BITS
    ).reshape(len(segments), -1)
    tables = {}
    for segment, histogram in zip(segments, histograms):
        values = np.arange(1 << len(segment.places))
        table = tables[segment.places] = np.zeros(
            (max_distance + 1, len(values)), np.float32
        )
        table[0] = histogram[values]
        for position in range(len(segment.places)):
            table[1:] += table[:-1, values ^ (1 << position)]
    return tables


def _estimate_probe_costs(
    partition: BitPartition, bits: np.ndarray, histograms: dict, n_fingerprints: int
) -> np.ndarray:
    """Estimate the candidate count plus the probe cost, by threshold (starting at -1) and query."""
    candidate_counts, *other_segments = (
        histograms[segment.places][:, segment.keys(bits)]
        for segment in partition.segments()
    )
    for segment_counts in other_segments:
        candidate_counts = np.stack(
            [
                (candidate_counts[: d + 1] * segment_counts[d::-1]).sum(axis=0)
                / n_fingerprints
                for d in range(len(candidate_counts))
            ]
        )
    probe_counts = np.array(
        [
            math.comb(len(partition.places), distance)
            for distance in range(len(candidate_counts))
        ]
    )
    return np.cumsum(
        np.vstack(
            [np.zeros(len(bits)), candidate_counts + PROBE_COST * probe_counts[:, None]]
        ),
        axis=0,
    )


def _build_bucket_entries(
    partition_idx: int, keys: np.ndarray, fingerprints: np.ndarray, is_probe: bool
) -> pa.RecordBatch:
    buckets = extend_hashes(keys, np.uint64(partition_idx)).view(np.int64)
    return pa.record_batch(
        {
            "bucket": buckets,
            "is_probe": np.full(len(keys), is_probe),
            "fingerprint": fingerprints,
        }
    )


def _assign_tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Split each skewed bucket into a grid of tiles, replicating probes across a row and fingerprints down a column."""
    is_probe = F.col("is_probe")
    grid_sizes = entries.groupBy("bucket").agg(
        F.ceil(F.count_if(is_probe) / tile_rows).alias("rows"),
        F.ceil(F.count_if(~is_probe) / tile_rows).alias("columns"),
    )
    skewed_buckets = materialize(
        grid_sizes.filter(F.greatest("rows", "columns") > 1), "crowded-buckets"
    )
    n_rows = F.greatest("rows", F.lit(1))
    n_columns = F.greatest("columns", F.lit(1))
    salt = F.pmod(
        F.xxhash64("fingerprint"), F.when(is_probe, n_rows).otherwise(n_columns)
    )
    replica_ids = F.sequence(
        F.lit(0), F.when(is_probe, n_columns).otherwise(n_rows) - 1
    )
    tile = F.when(is_probe, F.xxhash64("bucket", salt, "other")).otherwise(
        F.xxhash64("bucket", "other", salt)
    )
    replicated_df = lookup_join(
        entries, skewed_buckets, ["bucket"], ["fingerprint"]
    ).withColumn("other", F.explode(replica_ids))
    return replicated_df.select(tile.alias("tile"), "is_probe", "fingerprint")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by tile so that no tile spans two output tables."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        tiles = table["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        yield table[:last_tile_start]
        buffered = table[last_tile_start:].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _find_verified_edges(
    tiles: np.ndarray, is_probe: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Verify each probe against the indexed fingerprints of its tile, which must sort before the probes."""
    offsets = run_offsets(tiles)
    probe_idx = np.flatnonzero(is_probe)
    tile_idx = np.searchsorted(offsets, probe_idx, side="right") - 1
    starts = offsets[tile_idx]
    sizes = row_sums(~is_probe, offsets)[tile_idx]
    edges = np.empty((2, 0), np.int64)
    for chunk in bounded_slices(sizes, CANDIDATES_PER_BATCH):
        a = np.repeat(fingerprints[probe_idx[chunk]], sizes[chunk])
        b = fingerprints[concat_ranges(starts[chunk], sizes[chunk])]
        is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (a < b)
        edges = _to_star_edges(np.hstack([edges, [a[is_match], b[is_match]]]))
    return edges


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce each connected component to a star, with one edge from its smallest node to every other node."""
    nodes, node_idx = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    pending_edges = node_idx.reshape(2, -1)
    while pending_edges.size:
        np.minimum.at(roots, pending_edges.max(axis=0), pending_edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        pending_edges = roots[pending_edges]
        pending_edges = pending_edges[:, pending_edges[0] != pending_edges[1]]
    return np.stack([nodes[roots], nodes])[:, roots != np.arange(len(nodes))]
