"""Text metrics used by the quality rules: word counts, repetition, script and tokenisation statistics."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from chronomart.llm.arrays import sizes_to_offsets, row_sums, run_offsets
from chronomart.llm.frames import apply_text_kernel
from chronomart.llm.vocabularies import Vocabulary, expand_word_tokens
from chronomart.llm.words import WORD_PATTERN, Words, code_points

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW_WORDS = 8

# A mixed-script word is assigned the script listed last. Kana is grouped with Han because Japanese mixes them.
SCRIPTS = {
    "none": r"\P{L}",
    "other": r"\p{L}",
    "latin": r"\p{Latin}",
    "greek": r"\p{Greek}",
    "cyrillic": r"\p{Cyrillic}",
    "hebrew": r"\p{Hebrew}",
    "arabic": r"\p{Arabic}",
    "devanagari": r"\p{Devanagari}",
    "thai": r"\p{Thai}",
    "hangul": r"\p{Hangul}",
    "han": r"[\p{Han}\p{Hiragana}\p{Katakana}]",
}

MEASURE_COLUMNS = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    script string, chars_per_token double, fallback_share double, token_entropy double"""


def compute_quality_measures(
    docs: DataFrame, vocabularies: Sequence[Vocabulary]
) -> DataFrame:
    """Add document-level quality metrics. Numeric metrics are 0 for a text that is null or has no words.

    - ``word_chars`` and ``n_symbols``: the number of characters in words, and how many are ``SYMBOLS``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by an 8-gram that occurs more than once in the text.
    - ``script``: the dominant script among words that contain letters, weighted by word length.
    - ``chars_per_token``, ``fallback_share`` and ``token_entropy``: averaged over ``vocabularies`` and computed
      on words only, so whitespace has no effect. The entropy is collision (order-2 Renyi) entropy in bits:
      -log2 of the probability that two tokens are equal. Unlike Shannon entropy, it does not grow with length.
    """
    script_table = _build_script_table()

    def compute_measures(texts: pa.Array) -> dict[str, np.ndarray]:
        words = Words.of(texts)
        distinct_words, codes = words.encoded()
        chars, lengths = code_points(distinct_words)
        char_offsets = sizes_to_offsets(lengths)
        symbol_counts = row_sums(
            np.isin(chars, list(map(ord, SYMBOLS)), kind="sort"), char_offsets
        )
        scripts = np.maximum.reduceat(
            script_table.take(chars, mode="clip"), char_offsets[:-1]
        )
        word_chars = row_sums(lengths[codes], words.offsets)
        token_stats = [
            _compute_token_measures(vocab, words, distinct_words, codes, word_chars)
            for vocab in vocabularies
        ]
        return {
            "n_words": words.counts(),
            "word_chars": word_chars,
            "n_symbols": row_sums(symbol_counts[codes], words.offsets),
            "n_dup_lines": _count_duplicate_lines(texts),
            "n_repeat_words": row_sums(
                words.in_repeated_window(codes, REPEAT_WINDOW_WORDS), words.offsets
            ),
            "script": _detect_dominant_scripts(words, scripts[codes], lengths[codes]),
            **dict(
                zip(
                    ("chars_per_token", "fallback_share", "token_entropy"),
                    np.mean(token_stats, axis=0),
                )
            ),
        }

    return apply_text_kernel(docs, compute_measures, MEASURE_COLUMNS)


def _build_script_table() -> np.ndarray:
    """Build a lookup table from code point to index in ``SCRIPTS``, covering the first three Unicode planes."""
    characters = "".join(map(chr, range(0x30000)))
    table = np.zeros(len(characters), np.uint8)
    for script_index, pattern in enumerate(SCRIPTS.values()):
        for run in regex.finditer(f"{pattern}+", characters):
            table[run.start() : run.end()] = script_index
    return table


def _detect_dominant_scripts(
    words: Words, scripts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    n_bins = len(words.counts()) * len(SCRIPTS)
    char_counts = np.bincount(
        words.owners() * len(SCRIPTS) + scripts, lengths * (scripts > 0), n_bins
    )
    return np.array(list(SCRIPTS))[char_counts.reshape(-1, len(SCRIPTS)).argmax(axis=1)]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    keys = (
        pc.list_parent_indices(lines_per_text).to_numpy() << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    keys = np.sort(keys[np.asarray(pc.match_substring_regex(lines, WORD_PATTERN))])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _compute_token_measures(
    vocabulary: Vocabulary,
    words: Words,
    distinct_words: pa.Array,
    codes: np.ndarray,
    word_chars: np.ndarray,
) -> list[np.ndarray]:
    ids, offsets = expand_word_tokens(
        vocabulary.encode_words(distinct_words), codes, words.offsets
    )
    n_tokens = np.diff(offsets)
    vocab_size = len(vocabulary.is_fallback)
    key_bases = (np.arange(len(n_tokens)) * vocab_size).astype(
        np.min_scalar_type(len(n_tokens) * vocab_size)
    )
    runs = run_offsets(np.sort(np.repeat(key_bases, n_tokens) + ids))
    counts = np.diff(runs)
    equal_pairs = row_sums(counts * (counts - 1), np.searchsorted(runs, offsets))
    return [
        word_chars / n_tokens.clip(1),
        row_sums(vocabulary.is_fallback[ids], offsets) / n_tokens.clip(1),
        np.log2((n_tokens * (n_tokens - 1) + 1) / (equal_pairs + 1)),
    ]
