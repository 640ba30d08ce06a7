"""Pure Python reference implementations of the text kernels, applied to a single text."""

from __future__ import annotations

import re
from collections import Counter

import xxhash

from chronomart.llm.licence_texts import PHRASES
from tests.llm.texts import ascii_lower, words_of


def simhash(text: str | None) -> int:
    words = words_of(ascii_lower(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_base_metrics(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    chars = "".join(words)
    return (
        len(words),
        len(chars),
        sum(map(chars.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def licence_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_phrase_positions(text: str | None) -> list[tuple[str, int]]:
    words = licence_words(text)
    return [
        (label, start)
        for label, phrase_words in (
            (label, licence_words(phrase)) for label, phrase in PHRASES
        )
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    ]
