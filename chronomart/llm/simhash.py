"""Near-duplicate detection with SimHash (Charikar, 2002): fingerprint, group and deduplicate documents."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.llm.arrays import to_byte_buffer, concat_ranges
from chronomart.llm.frames import document_key, join_results, apply_text_kernel
from chronomart.llm.hamming import find_hamming_edges
from chronomart.llm.words import Words
from chronomart.operators.components import connected_components
from chronomart.operators.skew import lookup_join
from chronomart.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each input row's ``doc_id``, bigint ``fingerprint`` and ``component_id`` (its group's smallest id).

    Two documents share an edge if their fingerprints are within Hamming distance ``max_distance``, and
    groups are the connected components. A fingerprint bit is set if it is set in more than half of the
    XXH64 hashes of the text's word shingles, after ASCII lowercasing. A text shorter than ``shingle_words``
    is a single shingle. A text that is null or has no words gets fingerprint 0 and is matched like any
    other. Null ids are ignored when choosing the smallest id.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    groups = _groups(
        fingerprints.groupBy("fingerprint").agg(
            F.min("document.doc_id").alias("first")
        ),
        max_distance,
    )
    with_groups = lookup_join(fingerprints, groups, ["fingerprint"], ["document"])
    return with_groups.select(
        "document.doc_id", "fingerprint", F.col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, nulls first."""
    fingerprints = _compute_fingerprints(docs, shingle_words)
    groups = _groups(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("first")),
        max_distance,
    )
    representatives = groups.select(F.col("first").alias("document")).distinct()
    return join_results(docs, representatives, "left_semi", document_key(), once=True)


def simhashes(texts: pa.Array, shingle_words: int) -> dict[str, np.ndarray]:
    """Compute the SimHash fingerprint of each text."""
    words = Words.of(pc.ascii_lower(texts))
    buffer, byte_offsets = to_byte_buffer(
        pc.binary_join_element_wise(words.values, "", " ")
    )
    widths = np.minimum(words.counts(), shingle_words)
    n_shingles = words.counts() - widths + (widths > 0)
    starts = concat_ranges(words.offsets[:-1], n_shingles)
    slices = map(
        slice,
        byte_offsets[starts].tolist(),
        (byte_offsets[starts + np.repeat(widths, n_shingles)] - 1).tolist(),
    )
    shingles = map(buffer.tobytes().__getitem__, slices)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(starts)
    )

    # For each byte of the hash, build a per-text histogram of its values and convert that to counts of set bits.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bin_offsets = np.repeat(256 * np.arange(len(texts)), n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return {"fingerprint": np.packbits(majority_bits, bitorder="little").view("<i8")}


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprints = apply_text_kernel(
        docs, partial(simhashes, shingle_words=shingle_words), "fingerprint long"
    )
    return materialize(fingerprints.select(document_key(), "fingerprint"), "simhashes")


def _groups(distinct_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Replace each distinct fingerprint's ``first`` with the minimum over its connected component."""
    distinct_fingerprints = materialize(distinct_fingerprints, "distinct-simhashes")
    edges = find_hamming_edges(distinct_fingerprints, max_distance)
    components = connected_components(
        distinct_fingerprints, "fingerprint", edges, F.min("first").alias("first")
    )
    return components.select("fingerprint", "first")
