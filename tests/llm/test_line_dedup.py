from __future__ import annotations

from random import Random

import pytest

from chronomart.llm.line_dedup import MinRunLength, remove_repeated_runs
from chronomart.llm.words import WHITESPACE_CHARS
from tests.comparison import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, words_of


def brute_force_line_dedup(
    texts: list[str | None], min_run_length: MinRunLength
) -> list[tuple]:
    """Compute the expected deduplication result by checking every run of non-blank lines."""
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        non_blank, removed = [
            line_no for line_no, line in enumerate(lines) if words_of(line)
        ], set()
        for start in range(len(non_blank)):
            for stop in range(start + 1, len(non_blank) + 1):
                run = tuple(
                    lines[line_no].strip(WHITESPACE_CHARS)
                    for line_no in non_blank[start:stop]
                )
                if run in seen and (
                    len(run) >= min_run_length.lines
                    or len(words_of(" ".join(run))) >= min_run_length.words
                ):
                    removed.update(range(non_blank[start], non_blank[stop - 1] + 1))
                seen.add(run)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results.append((doc_id, text and deduped_text, sorted(removed)))
    return results


@pytest.mark.parametrize(
    "shortest", [MinRunLength(1, 50), MinRunLength(3, 6), MinRunLength(5, 9)], ids=str
)
def test_removes_only_later_occurrences_of_repeated_runs(documents, shortest):
    rng = Random(7)
    lines = ["a", "b c", " b c\r", "d e f", "", " ", "g h i j k l", "m", "n", "o p"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n" * 9,
        *("\n".join(rng.choices(lines, k=rng.randrange(16))) for _ in range(120)),
    ]
    deduped_df = remove_repeated_runs(documents(texts), shortest)
    assert collect_sorted_rows(
        deduped_df.select("doc_id", "text", "removed_lines")
    ) == brute_force_line_dedup(texts, shortest)


def test_deduplicates_frequent_passage_but_keeps_common_short_line(documents):
    passage = generate_text(Random(8), 51)
    deduped_df = remove_repeated_runs(
        documents(
            [f"Home\nstart {doc_id}\n{passage}\nend {doc_id}" for doc_id in range(600)]
        )
    )
    assert collect_sorted_rows(deduped_df.select("doc_id", "removed_lines")) == [
        (0, []),
        *((doc_id, [2]) for doc_id in range(1, 600)),
    ]


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_first(documents):
    rows = [{"doc_id": doc_id, "text": "a\nb\nc"} for doc_id in (1, None, None)]
    deduped_df = remove_repeated_runs(documents(rows)).select("doc_id", "text")
    assert collect_sorted_rows(deduped_df) == [
        (None, "a\nb\nc"),
        (None, "a\nb\nc"),
        (1, ""),
    ]


def test_removes_repeated_half_of_very_long_document(documents):
    half = "\n".join(f"line {line_no}" for line_no in range(100_000))
    assert collect_sorted_rows(
        remove_repeated_runs(documents([f"{half}\n{half}"])).select("text")
    ) == [(half,)]


def test_removals_use_shuffled_hash_join_even_for_small_input(frame, capsys):
    remove_repeated_runs(frame("doc_id bigint, text string", [(1, "a")])).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan
