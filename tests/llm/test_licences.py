from __future__ import annotations

from itertools import takewhile
from operator import eq
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chronomart.llm.licence_texts import NOTICES, Template
from chronomart.llm.licences import (
    MatchSpan,
    find_best_match_chain,
    read_templates,
    scan_licences,
)
from chronomart.llm.suffix_automaton import SuffixAutomaton
from tests.llm.brute_force import licence_words, find_phrase_positions
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text

TOKENS = st.lists(st.integers(0, 2), max_size=12)


def common_suffix_length(left: list[int], right: list[int]) -> int:
    return sum(takewhile(bool, map(eq, reversed(left), reversed(right))))


@given(st.lists(TOKENS, max_size=4), TOKENS)
def test_matching_statistics_match_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for prefix_length, (state, length) in enumerate(
        automaton.matching_statistics(text), start=1
    ):
        suffix_lengths = {
            (seq_idx, end): common_suffix_length(text[:prefix_length], sequence[:end])
            for seq_idx, sequence in enumerate(sequences)
            for end in range(1, len(sequence) + 1)
        }
        assert length == max(suffix_lengths.values(), default=0)
        assert automaton.occurrences(state, length, 2) == {
            position: n for position, n in suffix_lengths.items() if n >= 2
        }
        full_matches = [
            seq_idx
            for (seq_idx, _), n in suffix_lengths.items()
            if n == len(sequences[seq_idx])
        ]
        assert sorted(automaton.whole_sequences(state, length)) == full_matches


def test_match_chain_preserves_template_order_and_trims_overlaps():
    overlapping = MatchSpan(3, 4, 5)
    out_of_order = MatchSpan(10, 0, 4)
    distant = MatchSpan(90, 9, 6)
    assert find_best_match_chain(
        [MatchSpan(0, 0, 5), overlapping, out_of_order, distant], max_gap=20
    ) == [MatchSpan(0, 0, 5), MatchSpan(5, 6, 3)]


def test_finds_all_phrase_occurrences(documents):
    rng = Random(15)
    fragments = "CC|by|cc-BY|General Public|License|licenseé|all rights|reserved.|_|GNU|\n".split(
        "|"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "ends in cc",
        "by starts",
        *(" ".join(rng.choices(fragments, k=30)) for _ in range(60)),
    ]
    for text, row in zip(
        texts, sorted(scan_licences(documents(texts)).collect()), strict=True
    ):
        assert (row.n_words, list(map(tuple, row.phrases))) == (
            len(licence_words(text)),
            find_phrase_positions(text),
        )


def test_default_notices_match_fully_without_false_positives(documents):
    rng = Random(16)
    texts = [
        f"{generate_text(rng, 30)}\n# {notice.text.upper()}\n{generate_text(rng, 9)}"
        for notice in NOTICES
    ]
    *notice_rows, prose_row = sorted(
        scan_licences(documents([*texts, generate_text(rng, 5000)])).collect()
    )
    for notice, row in zip(NOTICES, notice_rows, strict=True):
        assert (
            notice.label,
            1.0,
            [(30, 0, len(licence_words(notice.text)))],
        ) in row.notices
    assert not prose_row.notices


def test_edited_notice_matches_on_unchanged_spans(documents):
    notice = Template("made-up", " ".join(f"w{i}" for i in range(20)))
    text = "intro " + notice.text.replace("w5 ", "Some Holder Ltd ").replace("w12 ", "")
    (row,) = scan_licences(documents([text]), [notice], []).collect()
    assert row.notices == [("made-up", 0.9, [(1, 0, 5), (9, 6, 6), (15, 13, 7)])]


def test_read_templates_loads_directory_and_enforces_size_limit(
    spark, documents, tmp_path
):
    # Both licences are synthetic and share their first half.
    prefix, first_suffix, second_suffix = (
        generate_text(Random(seed), 2000) for seed in range(3)
    )
    (tmp_path / "Made-Up-1.0.txt").write_text(f"{prefix}\n{first_suffix}")
    (tmp_path / "Made-Up-2.0").write_text(f"{prefix}\n{second_suffix}")
    templates = read_templates(spark, str(tmp_path))
    (row,) = scan_licences(
        documents([f"{prefix} Some Holder Ltd {second_suffix}"]), templates
    ).collect()
    assert [(notice.label, notice.coverage) for notice in row.notices] == [
        ("made-up-1.0", 0.5),
        ("made-up-2.0", 1),
    ]
    with pytest.raises(ValueError, match="more than 1000 bytes"):
        read_templates(spark, str(tmp_path), max_bytes=1000)
