"""A generalised suffix automaton (Blumer et al., 1987) that accepts every substring of a set of sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Each state represents the substrings that share a set of end positions; state 0 is the empty string."""

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        prefixes = []
        self._wholes: dict[int, list[int]] = {}
        for sequence_index, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, start=1):
                state = self._extend(state, token)
                prefixes.append((state, sequence_index, end))
            self._wholes.setdefault(state, []).append(sequence_index)
        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, sequence_index, end in prefixes:
            for suffix in self._suffixes(state):
                self._ends[suffix].append((sequence_index, end))

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._links[state]
                length = self._lengths[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Map each (sequence, end) to the length of the match's longest suffix there, if at least ``min_length``."""
        match_lengths: dict[tuple[int, int], int] = {}
        for suffix in self._suffixes(state):
            length = min(length, self._lengths[suffix])
            if length < min_length:
                break
            for position in self._ends[suffix]:
                match_lengths.setdefault(position, length)
        return match_lengths

    def whole_sequences(self, state: int, length: int) -> Iterator[int]:
        """Yield the indices of the sequences that occur in full as a suffix of the match."""
        for suffix in self._suffixes(state):
            if self._lengths[suffix] <= length:
                yield from self._wholes.get(suffix, ())

    def _suffixes(self, state: int) -> Iterator[int]:
        while state:
            yield state
            state = self._links[state]

    def _add_state(
        self, length: int, transitions: dict[int, int], suffix_link: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1

    def _extend(self, last: int, token: int) -> int:
        if token in self._moves[last]:
            return self._exact_target(last, token)
        state = self._add_state(self._lengths[last] + 1, {}, 0)
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = state
            last = self._links[last]
        if last >= 0:
            self._links[state] = self._exact_target(last, token)
        return state

    def _exact_target(self, source: int, token: int) -> int:
        """Return the state whose longest substring is that of ``source`` plus ``token``, cloning one if needed."""
        target = self._moves[source][token]
        if self._lengths[target] == self._lengths[source] + 1:
            return target
        clone = self._add_state(
            self._lengths[source] + 1, dict(self._moves[target]), self._links[target]
        )
        self._links[target] = clone
        while source >= 0 and self._moves[source].get(token) == target:
            self._moves[source][token] = clone
            source = self._links[source]
        return clone
