"""A log-frequency Bloom filter (Talbot and Osborne, 2007), sharded by ranges of 64-bit hashes.

Each count is quantised to its bit length, called its *level*, and the key is inserted once for each
level up to that. A lookup probes successive levels until one is absent. False positives can therefore
overestimate a level, with larger errors increasingly unlikely, but a level is never underestimated.
"""

from __future__ import annotations

import numpy as np

from chronomart.llm.arrays import GOLDEN_RATIO, mix_hashes

# An entry sets all its bits in one 64-bit word, so that a probe costs one memory access.
BITS_SET_PER_KEY = 4
MAX_LEVEL = 63


def hashes_to_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each hash to its shard. The mapping is monotonic, so sorted hashes are also sorted by shard."""
    return _scale_to_range(hashes, np.uint64(n_shards))


def hashes_to_filter_keys(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Build filter keys with the shard in the upper 32 bits and the hash's lower 32 bits as a fingerprint.

    Only the fingerprint needs to be shuffled to the shard. With a few million keys per shard, fingerprint
    collisions are far rarer than the filter's false positives, and likewise can only overestimate a count.
    """
    return (
        hashes_to_shards(hashes, n_shards).view(np.uint64) << 32 | hashes & 0xFFFFFFFF
    )


def fingerprints_to_filter_keys(
    shard: int | np.ndarray, fingerprints: np.ndarray
) -> np.ndarray:
    """Reconstruct filter keys from a shard id and its fingerprints."""
    return np.uint64(shard << 32) | fingerprints


def filter_keys_to_shards(keys: np.ndarray) -> np.ndarray:
    """Extract the shard id from each filter key."""
    return (keys >> 32).view(np.int64)


def build_filter(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a filter from keys and their positive counts, returning it as an array of 64-bit words."""
    levels = np.frexp(counts)[1]
    words = np.zeros(1 + int(levels.sum()) * bits_per_entry // 64, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(
            words, *_word_indices_and_masks(keys, level, np.uint64(len(words)))
        )
    return words


def probe_levels(
    words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return each key's level, or 0 if absent. Each key is probed in its shard's ``words[start : start + size]``."""
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.flatnonzero(sizes)
    for level in range(1, MAX_LEVEL + 1):
        if not len(active_indices):
            break
        word_indices, masks = _word_indices_and_masks(
            keys[active_indices], level, sizes[active_indices].astype(np.uint64)
        )
        active_indices = active_indices[
            words[starts[active_indices] + word_indices] & masks == masks
        ]
        levels[active_indices] = level
    return levels


def estimate_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate each count as the midpoint of its level's range."""
    lower_bounds = 2.0 ** np.arange(MAX_LEVEL)
    return np.append(0.0, (3 * lower_bounds - 1) / 2)[levels]


def _word_indices_and_masks(
    keys: np.ndarray, level: int, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix_hashes(keys + np.uint64(level * int(GOLDEN_RATIO) % 2**64))
    masks = np.zeros_like(hashes)
    for bit in range(BITS_SET_PER_KEY):
        masks |= np.uint64(1) << ((hashes >> 6 * bit) & 63)
    return _scale_to_range(hashes, sizes), masks


def _scale_to_range(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return (((hashes >> 32) * sizes) >> 32).view(np.int64)
