"""Licence detection using a word-level suffix automaton built from all licence templates.

Each text is scanned in a single pass, regardless of the number of templates. Its matching statistics
give the long exact matches, which are then chained in order into the spans of each template that the
text covers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from pathlib import PurePosixPath
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.llm.arrays import row_sums
from chronomart.llm.frames import apply_text_kernel
from chronomart.llm.licence_texts import NOTICES, PHRASES, Template
from chronomart.llm.suffix_automaton import SuffixAutomaton
from chronomart.llm.words import Words

# The automaton is shipped to every task and is about 250 times the size of its templates.
MAX_TEMPLATE_BYTES = 1 << 20

FINDING_COLUMNS = """
    n_words long,
    phrases array<struct<label: string, word: long>>,
    notices array<struct<
        label: string, coverage: double, spans: array<struct<word: long, template_word: long, length: long>>>>"""


class MatchSpan(NamedTuple):
    """An exact match of ``length`` words, starting at ``word`` in the text and ``template_word`` in the template."""

    word: int
    template_word: int
    length: int

    @property
    def end(self) -> int:
        return self.word + self.length

    @property
    def template_end(self) -> int:
        return self.template_word + self.length

    def tail(self, length: int) -> MatchSpan:
        return MatchSpan(self.end - length, self.template_end - length, length)


def scan_licences(
    docs: DataFrame,
    notices: Sequence[Template] = NOTICES,
    phrases: Sequence[Template] = PHRASES,
    min_match: int = 4,
    max_gap: int = 20,
) -> DataFrame:
    """Add each text's ``n_words``, the positions of its ``phrases``, and any fully or partially matched ``notices``.

    Words are ASCII-lowercased runs of ASCII letters, digits and non-ASCII characters, indexed from 0.
    Each notice includes its best chain of ``spans`` and the fraction of the template's words that they
    cover. A chain consists of matches of at least ``min_match`` words (or of an entire shorter template)
    that are at most ``max_gap`` words apart in the text. Ties are broken in favour of the first chain.
    A null text has no words and no findings.
    """
    return apply_text_kernel(
        docs,
        _LicenceScanner(notices, phrases, min_match, max_gap).scan,
        FINDING_COLUMNS,
    )


def read_templates(
    spark: SparkSession, directory: str, max_bytes: int = MAX_TEMPLATE_BYTES
) -> list[Template]:
    """Read one template per UTF-8 file in ``directory``, labelled with the lowercased file name without ``.txt``."""
    files = spark.read.format("binaryFile").load(directory)
    if (files.select(F.sum("length")).first()[0] or 0) > max_bytes:
        raise ValueError(
            f"the templates in {directory} take more than {max_bytes} bytes"
        )
    return sorted(
        Template(
            PurePosixPath(path).name.lower().removesuffix(".txt"),
            content.decode("utf-8-sig", "replace"),
        )
        for path, content in files.select("path", "content").collect()
    )


def find_best_match_chain(
    matches: Sequence[MatchSpan], max_gap: int
) -> list[MatchSpan]:
    """Return the chain of matches that maximises template coverage, in text order and trimmed to remove overlaps."""
    matches = sorted(matches, key=lambda match: (match.end, match.template_end))
    dp: list[tuple[int, int | None, int]] = (
        []
    )  # Per match: total words covered, predecessor index, words added.
    for idx, match in enumerate(matches):
        best = (match.length, None, match.length)
        for prev_idx in range(idx - 1, -1, -1):
            prev_match = matches[prev_idx]
            if prev_match.end + max_gap < match.word:
                break
            n_added = min(
                match.length,
                match.end - prev_match.end,
                match.template_end - prev_match.template_end,
            )
            if n_added > 0 and dp[prev_idx][0] + n_added > best[0]:
                best = (dp[prev_idx][0] + n_added, prev_idx, n_added)
        dp.append(best)
    chain = []
    idx = max(range(len(dp)), key=lambda i: dp[i][0])
    while idx is not None:
        chain.append(matches[idx].tail(dp[idx][2]))
        idx = dp[idx][1]
    return chain[::-1]


def _tokenize_licence_texts(texts: pa.Array) -> Words:
    def is_word_byte(text_bytes: np.ndarray) -> np.ndarray:
        return (
            (text_bytes - ord("a") < 26)
            | (text_bytes - ord("0") < 10)
            | (text_bytes >= 0x80)
        )

    return Words.of(pc.ascii_lower(texts), is_word_byte)


class _LicenceScanner:
    """Matches texts using a suffix automaton and its vocabulary, whose sizes depend only on the templates."""

    def __init__(
        self,
        notices: Sequence[Template],
        phrases: Sequence[Template],
        min_match: int,
        max_gap: int,
    ):
        templates = [*phrases, *notices]
        words = _tokenize_licence_texts(
            pa.array([template.text for template in templates], pa.string())
        )
        if not len(templates) or not words.counts().all():
            raise ValueError("there must be templates, and each must have a word")
        self.labels = [template.label for template in templates]
        self.n_phrases = len(phrases)
        self.min_match, self.max_gap = min_match, max_gap
        self.sizes = words.counts().tolist()
        self.lexicon, tokens = words.encoded()
        self.automaton = SuffixAutomaton(
            template_tokens.tolist()
            for template_tokens in np.split(tokens, words.offsets[1:-1])
        )
        bigram_starts = words.window_starts(2)
        self.pairs = np.unique(
            self._pair(tokens[bigram_starts], tokens[bigram_starts + 1])
        )
        self.short_openers = tokens[words.offsets[:-1][words.counts() < min_match]]

    def scan(self, texts: pa.Array) -> dict[str, Sequence]:
        words = _tokenize_licence_texts(texts)
        matches: dict[tuple[int, int], list[MatchSpan]] = defaultdict(list)
        for text_idx, word_offset, tokens in self._promising_stretches(words):
            for template_idx, span in self._matches(word_offset, tokens):
                matches[text_idx, template_idx].append(span)
        phrases, notices = ([[] for _ in range(len(texts))] for _ in range(2))
        for (text_idx, template_idx), spans in sorted(matches.items()):
            if template_idx < self.n_phrases:
                phrases[text_idx] += [
                    (self.labels[template_idx], span.word) for span in spans
                ]
            else:
                chain = find_best_match_chain(spans, self.max_gap)
                coverage = sum(span.length for span in chain) / self.sizes[template_idx]
                notices[text_idx].append((self.labels[template_idx], coverage, chain))
        return {"n_words": words.counts(), "phrases": phrases, "notices": notices}

    def _pair(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first.astype(np.int64) * len(self.lexicon) + second

    def _promising_stretches(
        self, words: Words
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield candidate token runs, splitting at bigrams that occur in no template (where the automaton
        would reset anyway) and skipping runs that are too short to match."""
        tokens = pc.index_in(words.values, self.lexicon).fill_null(-1).to_numpy()
        positions = np.flatnonzero(tokens >= 0)
        tokens = tokens[positions]
        text_indices = words.owners()[positions]
        is_boundary = np.ones(len(positions) + 1, bool)
        is_unknown_bigram = ~np.isin(self._pair(tokens[:-1], tokens[1:]), self.pairs)
        is_boundary[1:-1] = (
            (np.diff(positions) > 1) | (np.diff(text_indices) > 0) | is_unknown_bigram
        )
        boundaries = np.flatnonzero(is_boundary)
        is_candidate = (np.diff(boundaries) >= self.min_match) | (
            row_sums(np.isin(tokens, self.short_openers), boundaries) > 0
        )
        for start, stop in zip(
            boundaries[:-1][is_candidate], boundaries[1:][is_candidate]
        ):
            text_idx = int(text_indices[start])
            yield text_idx, int(positions[start] - words.offsets[text_idx]), tokens[
                start:stop
            ].tolist()

    def _matches(
        self, word_offset: int, tokens: list[int]
    ) -> Iterator[tuple[int, MatchSpan]]:
        """Yield full-template matches and, for notices, maximal exact matches of at least ``min_match`` words."""
        max_lengths = {}
        for end, (state, length) in enumerate(
            self.automaton.matching_statistics(tokens), start=word_offset + 1
        ):
            for template_idx in self.automaton.whole_sequences(state, length):
                max_lengths[template_idx, end - self.sizes[template_idx], 0] = (
                    self.sizes[template_idx]
                )
            for (
                template_idx,
                template_end,
            ), match_length in self.automaton.occurrences(
                state, length, self.min_match
            ).items():
                if template_idx >= self.n_phrases:
                    max_lengths[
                        template_idx, end - match_length, template_end - match_length
                    ] = match_length
        for (template_idx, text_start, template_start), length in max_lengths.items():
            yield template_idx, MatchSpan(text_start, template_start, length)
