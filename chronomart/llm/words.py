"""Word splitting, both as Spark expressions and as vectorised operations on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from chronomart.llm.arrays import (
    binary_rows,
    bounded_slices,
    extend_hashes,
    to_byte_buffer,
    mix_hashes,
)

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Kernels process this much text at a time, which bounds their memory use regardless of the Arrow batch size.
SLICE_BYTES = 2 << 20


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def valid_utf8_text() -> Column:
    """Return the ``text`` column as passed to kernels, with invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def iter_text_slices(
    texts: pa.Array, n_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, texts) chunks of about ``n_bytes`` without splitting a text. Nulls become empty strings."""
    texts = texts.fill_null("")
    for row_slice in bounded_slices(pc.binary_length(texts).to_numpy(), n_bytes):
        yield row_slice, texts[row_slice]


def is_not_space(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (content != 0x20) & ((content < 0x09) | (content > 0x0D))


@dataclass(frozen=True)
class Words:
    """The words of several texts in one flat array; the words of text ``i`` start at ``offsets[i]``."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_space,
    ) -> Words:
        """Split non-null texts into runs of bytes for which ``is_word_byte`` is true."""
        content, text_offsets = to_byte_buffer(texts)
        in_word = is_word_byte(content)
        prev_in_word = np.concatenate([[False], in_word])
        prev_in_word[text_offsets] = False
        is_word_start = in_word & ~prev_in_word[:-1]
        word_bytes = content[in_word]
        values = binary_rows(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes)),
        )
        return cls(
            values.view(pa.string()),
            np.searchsorted(np.flatnonzero(is_word_start), text_offsets),
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every n-gram of ``width`` words that lies within a single text."""
        ends = np.repeat(self.offsets[1:], self.counts())
        return np.flatnonzero(np.arange(len(ends)) + width <= ends)

    def in_repeated_window(self, codes: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram of ``width`` words that repeats within its text.

        ``codes`` are the dictionary indices of the words. N-grams are compared by a 64-bit hash.
        """
        codes = codes.astype(np.uint64)
        hashes = mix_hashes(self.owners().astype(np.uint64) + 1)
        for shift in range(width):
            hashes = extend_hashes(hashes, np.roll(codes, -shift))
        starts = self.window_starts(width)
        sorted_hashes = np.sort(hashes[starts])
        is_repeated = pc.is_in(
            pa.array(hashes[starts]),
            pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]),
        )
        starts = starts[is_repeated.to_numpy(zero_copy_only=False)]
        is_covered = np.zeros(len(codes), bool)
        for shift in range(width):
            is_covered[starts + shift] = True
        return is_covered


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all words, and each word's length in code points."""
    concatenated = to_byte_buffer(words)[0].tobytes().decode()
    return (
        np.frombuffer(concatenated.encode("utf-32-le"), np.uint32),
        pc.utf8_length(words).to_numpy(),
    )
