"""Pack tokenised documents into fixed-length sequences using shortest-pack-first histogram packing.

The plan is computed from the length histogram alone (Krell and others, 2021), whose size is bounded
by the sequence length. It assigns ranges of ranks within each length to sequences, and is joined back
to the pieces on length and rank.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.llm.arrays import binary_rows, sizes_to_offsets, concat_ranges
from chronomart.llm.expressions import integer_divide
from chronomart.llm.frames import hash_range_bucket, add_cumulative_offsets
from chronomart.llm.vocabularies import Vocabulary
from chronomart.llm.words import iter_text_slices, valid_utf8_text
from chronomart.scratch import materialize

SEQUENCE_TOKENS = 2048


class Placement(NamedTuple):
    """Assignment of equal-length pieces to consecutive sequences, ``repeats`` per sequence, starting at ``offset``."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    offset: int
    repeats: int


def encode_ids(ids: np.ndarray, id_bytes: int) -> np.ndarray:
    """Encode token ids as little-endian unsigned integers of ``id_bytes`` bytes."""
    if int(ids.max(initial=0)) >> 8 * id_bytes:
        raise ValueError(f"id {ids.max()} does not fit into {id_bytes} bytes")
    return ids.astype(f"<u{id_bytes}")


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenise each text, append ``eos_id`` and split it into pieces of ``capacity`` tokens plus any remainder.

    Returns one row per piece: ``doc_id``, ``start``, ``length``, the document's token count ``doc_tokens``
    and the ``ids``, encoded in ``id_bytes`` bytes each. A null or empty text yields one piece containing
    only ``eos_id``. Duplicate rows are chunked independently.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                ids, offsets = vocabulary.encode(texts)
                token_counts = np.diff(offsets) + 1
                n_pieces = -(-token_counts // capacity)
                doc_indexes = np.repeat(np.arange(len(token_counts)), n_pieces)
                starts = capacity * concat_ranges(np.zeros_like(token_counts), n_pieces)
                lengths = np.minimum(capacity, token_counts[doc_indexes] - starts)
                encoded_ids = encode_ids(np.insert(ids, offsets[1:], eos_id), id_bytes)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_indexes),
                        "start": starts,
                        "length": lengths,
                        "doc_tokens": token_counts[doc_indexes],
                        "ids": binary_rows(encoded_ids, sizes_to_offsets(lengths)),
                    }
                )

    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_text())
    return texts.mapInArrow(
        chunk_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign lengths in descending order, each to the shortest packs with enough remaining capacity.

    Packs with the same layout form a pattern and are filled together. Each length splits or creates
    only a few patterns, so the plan size depends on ``capacity`` and is nearly independent of the counts.
    """
    patterns: list[tuple[int, int, int]] = (
        []
    )  # Min-heap of (tokens used, first sequence, number of sequences).
    placements, n_sequences = [], 0
    for length, total in sorted(histogram.items(), reverse=True):
        remaining = total
        while remaining:
            if patterns and patterns[0][0] + length <= capacity:
                used_tokens, first_sequence, n_packs = heapq.heappop(patterns)
                if n_packs > remaining:
                    heapq.heappush(
                        patterns,
                        (used_tokens, first_sequence + remaining, n_packs - remaining),
                    )
                    n_packs = remaining
            else:
                used_tokens = 0
                first_sequence = n_sequences
                n_packs = max(1, remaining // (capacity // length))
                n_sequences += n_packs
            repeats = min((capacity - used_tokens) // length, remaining // n_packs)
            placements.append(
                Placement(
                    length,
                    total - remaining,
                    n_packs * repeats,
                    first_sequence,
                    used_tokens,
                    repeats,
                )
            )
            heapq.heappush(
                patterns, (used_tokens + repeats * length, first_sequence, n_packs)
            )
            remaining -= n_packs * repeats
    return placements


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence; both start at 0 and leave no gaps.

    ``pieces`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``. Other columns are
    passed through. Pieces of equal length are ranked by a row hash, so the result is deterministic.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    plan = spark.createDataFrame(
        pa.Table.from_pylist(
            [p._asdict() for p in plan_packs(histogram, capacity)], schema
        )
    )

    hashed_pieces = pieces.select(
        "length",
        F.xxhash64("doc_id", "start").alias("draw"),
        F.struct("*").alias("piece"),
    )
    sort_keys = ["draw", F.xxhash64("piece")]
    ranked = add_cumulative_offsets(
        hashed_pieces,
        "length",
        hash_range_bucket(spark, F.col("draw")),
        sort_keys,
        F.lit(1),
    )
    relative_rank = F.col("position") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(plan), "length")
        .filter((relative_rank >= 0) & (relative_rank < F.col("n_pieces")))
        .select(
            "piece.*",
            (
                F.col("first_sequence")
                + integer_divide(relative_rank, F.col("repeats"))
            ).alias("sequence_id"),
            (
                F.col("offset") + relative_rank % F.col("repeats") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(
    packed: DataFrame,
    pad_id: int,
    capacity: int = SEQUENCE_TOKENS,
    id_bytes: int = 4,
    pad_powers_of_two: bool = True,
) -> DataFrame:
    """Return one row per sequence: ``ids`` padded to ``capacity``, and the ``doc_ids`` and ``lengths`` of its pieces.

    If ``pad_powers_of_two`` is false, sequences whose length is a power of two are left unpadded, for
    trainers that batch by length.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        capacity * id_bytes,
        F.lit(pad_id.to_bytes(id_bytes, "little")),
    )
    if not pad_powers_of_two:
        padded_ids = F.when(F.bit_count("n_tokens") == 1, concatenated_ids).otherwise(
            padded_ids
        )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            padded_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
