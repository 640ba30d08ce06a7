from __future__ import annotations

import math
from random import Random

import pytest

from chronomart.llm.bit_sliced import (
    BLOCK_QUERIES,
    build_index,
    quantise,
    compute_tile_grid,
    top_k,
)
from tests.comparison import collect_sorted_rows

COLUMNS = "vec_id bigint, embedding array<double>"


def brute_force_top_k(vectors: list[tuple[int, list[float]]], k: int) -> list[tuple]:
    quantised = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in vectors
    ]
    neighbours = []
    for query_id, query_vector in dict(quantised).items():
        scores = sorted(
            (-sum(a * b for a, b in zip(query_vector, vector)), vec_id)
            for vec_id, vector in quantised
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], start=1)
        ]
    return sorted(neighbours)


@pytest.mark.parametrize(
    ("spread", "block_rows", "block_queries"),
    [(0.02, 64, 512), (1.0, 37, 40), (1e7, 8192, 512)],
    ids=["ties", "blocks", "huge"],
)
def test_top_k_matches_brute_force(
    frame, shuffling_spark, spread, block_rows, block_queries
):
    rng = Random(3)
    vectors = [
        (vec_id, [rng.uniform(-spread, spread) for _ in range(7)])
        for vec_id in rng.sample(range(-500, 500), 150)
    ]
    quantised_df = quantise(frame(COLUMNS, vectors, shuffling_spark).coalesce(2), 64)
    assert collect_sorted_rows(
        top_k(build_index(quantised_df, block_rows), quantised_df, 5, block_queries)
    ) == brute_force_top_k(vectors, 5)


def test_keeps_ragged_and_duplicate_vectors_and_drops_invalid_ones(frame):
    valid_vectors = [
        (1, [0.5, -1.0]),
        (2, [0.25]),
        (3, []),
        (4, [0.0, 0.0, 9.0]),
        (1, [0.5, -1.0]),
    ]
    invalid_vectors = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (9, [1e30]),
        (None, [1.0]),
    ]
    quantised_df = quantise(frame(COLUMNS, valid_vectors + invalid_vectors), 64)
    assert collect_sorted_rows(
        top_k(build_index(quantised_df), quantised_df, 20)
    ) == brute_force_top_k(valid_vectors, 20)


def test_tiles_without_queries_or_index_blocks_produce_no_rows(frame):
    vectors = [(vec_id, [vec_id / 64, 1.0]) for vec_id in range(12)]
    quantised_df = quantise(frame(COLUMNS, vectors).coalesce(1), 64)
    assert collect_sorted_rows(
        top_k(build_index(quantised_df, block_rows=6), quantised_df, 3, block_queries=1)
    ) == brute_force_top_k(vectors, 3)
    assert top_k(build_index(quantised_df.limit(0)), quantised_df, 3).isEmpty()


def test_index_replication_stays_constant_until_query_groups_are_full():
    assert compute_tile_grid(100, 10_000, 900) == (1, 900)
    assert (
        compute_tile_grid(20_000, 10_000, 900)
        == compute_tile_grid(30 * BLOCK_QUERIES, 10_000, 900)
        == (30, 30)
    )
    assert compute_tile_grid(90 * BLOCK_QUERIES, 10_000, 900) == (90, 10)
