from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chronomart.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    plan_packs,
)
from chronomart.llm.vocabularies import open_vocabulary, resolve_vocabulary_path
from tests.comparison import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text


def pack_histogram(histogram: dict[int, int], capacity: int) -> list[list[int]]:
    packs = defaultdict(list)
    for placement in plan_packs(histogram, capacity):
        for piece_idx in range(placement.n_pieces):
            pack = packs[placement.first_sequence + piece_idx // placement.repeats]
            assert (
                sum(pack)
                == placement.offset + piece_idx % placement.repeats * placement.length
            )
            pack.append(placement.length)
    return [packs[sequence_id] for sequence_id in range(len(packs))]


@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30)))
def test_plan_places_each_piece_once_without_gaps(histogram):
    packs = pack_histogram(histogram, 20)
    assert Counter(length for pack in packs for length in pack) == histogram
    assert all(0 < sum(pack) <= 20 for pack in packs)
    assert sum(sum(pack) <= 10 for pack in packs) <= 1


def test_piece_is_assigned_to_shortest_pack():
    assert pack_histogram({8: 1, 6: 1, 2: 1}, 10) == [[8], [6, 2]]


def test_plan_for_trillions_of_pieces_is_compact_with_minimal_padding():
    rng = Random(11)
    histogram = {
        length: rng.randrange(10**9, 10**12) // length for length in range(1, 2049)
    }
    plan = plan_packs(histogram, 2048)
    n_sequences = max(
        placement.first_sequence + placement.n_pieces // placement.repeats
        for placement in plan
    )
    assert len(plan) < 100_000
    assert (
        sum(length * count for length, count in histogram.items())
        > 0.99 * 2048 * n_sequences
    )


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_packed_sequences_round_trip_to_document_tokens(documents, id_bytes):
    rng = Random(12)
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    texts = [
        *EDGE_CASE_TEXTS,
        "a" + " a" * 62,
        *(generate_text(rng, rng.randrange(80)) for _ in range(40)),
        *["the same"] * 30,
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    pieces_df = chunk_documents(
        documents([*rows, rows[-1]]), open_vocabulary(path, False), 1, 64, id_bytes
    )
    packed_df = pack_pieces(pieces_df, 64)
    assert collect_sorted_rows(
        pack_pieces(pieces_df.repartition(5), 64)
    ) == collect_sorted_rows(packed_df)

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 300, 64, id_bytes).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    unpacked = defaultdict(list)
    for piece in sorted(packed_df.collect()):
        sequence = sequences[piece.sequence_id]
        ids = np.frombuffer(sequence.ids, f"<u{id_bytes}").tolist()
        assert ids[sum(sequence.lengths) :] == [300] * (64 - sum(sequence.lengths))
        unpacked[piece.doc_id] += ids[piece.offset : piece.offset + piece.length]
    tokenizer = Tokenizer.from_file(path)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert list(unpacked.values()) == [*expected[:-1], 2 * expected[-1]]


def test_rejects_piece_longer_than_capacity(frame):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(frame("doc_id bigint, start bigint, length bigint", [(1, 0, 9)]), 8)


@pytest.mark.parametrize(
    ("pad_powers_of_two", "sizes"), [(True, [8] * 8), (False, [1, 2, 8, 4, 8, 8, 8, 8])]
)
def test_padding_is_optional_for_power_of_two_lengths(frame, pad_powers_of_two, sizes):
    schema = (
        "sequence_id bigint, offset bigint, doc_id bigint, length bigint, ids binary"
    )
    packed_df = frame(
        schema, [(length, 0, length, length, b"x" * length) for length in range(1, 9)]
    )
    sequences_df = assemble_sequences(packed_df, 0, 8, 1, pad_powers_of_two)
    assert [len(row.ids) for row in sorted(sequences_df.collect())] == sizes
