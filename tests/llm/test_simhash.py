from __future__ import annotations

import itertools
import re
from random import Random

import numpy as np
import pytest

from chronomart.llm import hamming
from chronomart.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.comparison import in_order, collect_sorted_rows
from tests.llm.brute_force import simhash
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_near_duplicate_groups_match_brute_force(documents):
    rng = Random(1)
    originals = [generate_text(rng, 400) for _ in range(4)]
    near_duplicates = [
        f"{text} {generate_text(rng, n_extra_words)}"
        for n_extra_words in range(8)
        for text in originals
    ]
    texts = [*EDGE_CASE_TEXTS, *near_duplicates, originals[0].upper()]
    fingerprints = list(map(simhash, texts))
    pairs = itertools.combinations(range(len(texts)), 2)
    close_pairs = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in close_pairs)
    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), component_id)
        for doc_id, component_id in components(range(len(texts)), close_pairs).items()
    ]
    assert collect_sorted_rows(find_near_duplicate_groups(documents(texts))) == expected


@pytest.mark.parametrize(
    ("distance", "n_partitions", "tile_rows"), [(3, 4, 16), (3, 2, 4096), (4, 3, 50)]
)
def test_hamming_edges_yield_same_components_as_brute_force(
    frame, shuffling_spark, distance, n_partitions, tile_rows
):
    rng, fingerprints = Random(2), set()
    # Every other chain starts with its upper 32 bits zero, which skews the buckets and makes the thresholds unequal.
    for chain in range(120):
        fingerprint = rng.getrandbits(32 if chain % 2 else 64)
        for _ in range(8):
            fingerprints.add(to_signed_int64(fingerprint))
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
    fingerprints_df = frame(
        "fingerprint bigint",
        [(fingerprint,) for fingerprint in fingerprints],
        shuffling_spark,
    ).coalesce(2)
    edges = collect_sorted_rows(
        hamming.find_hamming_edges(fingerprints_df, distance, n_partitions, tile_rows)
    )
    close_pairs = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert components(fingerprints, edges) == components(fingerprints, close_pairs)


def test_dense_cluster_yields_few_edges(frame):
    fingerprints_df = frame(
        "fingerprint bigint", [(fingerprint,) for fingerprint in range(1024)]
    ).coalesce(1)
    edges = collect_sorted_rows(hamming.find_hamming_edges(fingerprints_df, 3))
    assert set(components(range(1024), edges).values()) == {0}
    assert len(edges) < 5 * 1024


def test_thresholds_minimise_cost_while_guaranteeing_recall():
    marginal_costs = np.random.default_rng(0).random((3, 4, 50))
    costs = np.concatenate(
        [np.zeros((3, 1, 50)), marginal_costs.cumsum(axis=1)], axis=1
    )
    thresholds, min_costs = hamming.allocate_thresholds(list(costs))
    valid_allocations = [
        allocation
        for allocation in itertools.product(range(5), repeat=3)
        if sum(allocation) == 4
    ]
    assert ((thresholds + 1).sum(axis=0) == 4).all()
    assert np.allclose(
        min_costs,
        np.min(
            [
                costs[range(3), allocation].sum(axis=0)
                for allocation in valid_allocations
            ],
            axis=0,
        ),
    )
    assert np.allclose(
        min_costs,
        np.take_along_axis(costs, thresholds[:, None] + 1, axis=1).sum(axis=(0, 1)),
    )


def test_correlated_bits_share_a_partition():
    bits = np.tile(np.random.default_rng(0).integers(2, size=(500, 4)), 16)
    partitions = hamming.group_correlated_bits(500, bits.T @ bits, 4)
    assert sorted(sorted(partition.places) for partition in partitions) == [
        list(range(n, 64, 4)) for n in range(4)
    ]


def test_larger_tables_use_fewer_bit_partitions():
    assert [
        hamming.choose_partition_count(n_rows, 3) for n_rows in (10**6, 10**11)
    ] == [4, 2]


def test_drop_near_duplicates_keeps_one_row_per_group(documents):
    rows = [
        (5, "a b c d"),
        (5, "a b c d"),
        (7, "A  B c d"),
        (5, "quite another text"),
        (None, "no id"),
        (9, "no id"),
    ]
    deduped_df = drop_near_duplicates(
        documents([{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    )
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == in_order(
        [rows[0], rows[3], rows[4]]
    )


def test_text_column_is_shuffled_once(documents, capsys):
    drop_near_duplicates(documents(["a", "b", "c"])).explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput .*text#", capsys.readouterr().out)) == 1
