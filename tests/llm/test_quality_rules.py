from __future__ import annotations

import math
from collections import Counter
from random import Random

import pytest
import sentencepiece

from chronomart.llm.quality_rules import (
    QualityRules,
    default_vocabularies,
    drop_low_quality,
    evaluate_quality,
)
from chronomart.llm.text_measures import compute_quality_measures
from chronomart.llm.vocabularies import open_vocabulary, resolve_vocabulary_path
from tests.comparison import collect_sorted_rows
from tests.llm.brute_force import compute_base_metrics
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, words_of

TO_CYRILLIC = str.maketrans("abcdefghijklmnopqrstuvwxyz", "абцдефгхийклмнопкрстуввжыз")


def test_quality_measures_match_brute_force(documents):
    rng = Random(13)
    path = resolve_vocabulary_path("piece_bpe_32k.model")
    fragments = ["a ", "a ", "a ", "é# ", "\n", "<b>\n"]
    texts = [*EDGE_CASE_TEXTS, "a " * 8, "a " * 9]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(80)]
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    measures_df = compute_quality_measures(documents(texts), [open_vocabulary(path)])
    for text, row in zip(texts, sorted(measures_df.collect()), strict=True):
        assert (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        ) == compute_base_metrics(text)
        ids = [token for word in words_of(text) for token in tokenizer.encode(word)]
        equal_pairs = sum(count * (count - 1) for count in Counter(ids).values())
        assert row.chars_per_token == pytest.approx(row.word_chars / max(len(ids), 1))
        assert row.fallback_share == pytest.approx(
            sum(map(tokenizer.is_byte, ids)) / max(len(ids), 1)
        )
        assert row.token_entropy == pytest.approx(
            math.log2((len(ids) * (len(ids) - 1) + 1) / (equal_pairs + 1))
        )


def test_detects_dominant_script(documents):
    expected_scripts = {
        "привет, мир ok": "cyrillic",
        "été 2024 100000": "latin",
        "12 + 3": "none",
    }
    expected_scripts |= {"これは本です": "han", "ሰላም": "other"}
    measures_df = compute_quality_measures(
        documents(list(expected_scripts)), default_vocabularies()
    )
    assert (
        dict(collect_sorted_rows(measures_df.select("text", "script")))
        == expected_scripts
    )


def test_rejects_low_quality_text_using_per_language_bounds(documents):
    rng = Random(14)
    clean = [("xx", generate_text(rng, rng.randrange(60, 400))) for _ in range(30)]
    clean += [("yy", generate_text(rng, 200).translate(TO_CYRILLIC)) for _ in range(30)]
    clean += [(None, generate_text(rng, 200)), ("rare", generate_text(rng, 200))]
    clean += [
        (
            "el",
            " ".join(
                "".join(rng.choices("αβγδεζηθικλμνξοπρστυ", k=5)) for _ in range(100)
            ),
        )
    ]
    # The low-quality texts are synthetic. One is duplicated enough to make up most of the rows for its language.
    rejection_reasons = {
        generate_text(rng, 19): "base",
        f"{generate_text(rng, 30)} " * 3: "base",
        " | ".join(generate_text(rng, 200).split()): "token_entropy",
        " ".join(
            word + chr(rng.randrange(0x1F900, 0x1F9FF))
            for word in generate_text(rng, 200).split()
        ): "fallback_share",
        " ".join(
            "".join(rng.choices("0a1b2c3d4e5f", k=30)) for _ in range(100)
        ): "chars_per_token",
        " ".join(map(str, range(100))): "no_letters",
        None: "base",
    }
    rows = [
        *clean,
        *(("xx", text) for text in rejection_reasons),
        *[("xx", list(rejection_reasons)[2])] * 60,
    ]
    docs = documents(
        [
            {"doc_id": doc_id, "lang": lang, "text": text}
            for doc_id, (lang, text) in enumerate(rows)
        ]
    )

    results = collect_sorted_rows(
        evaluate_quality(docs, default_vocabularies()).select(
            "doc_id", "kept", "reasons"
        )
    )
    for (_, text), (_, is_kept, reasons) in zip(rows, results, strict=True):
        assert (
            rejection_reasons[text] in reasons and not is_kept
            if text in rejection_reasons
            else is_kept and not reasons
        )
    assert (
        collect_sorted_rows(drop_low_quality(docs, default_vocabularies()))
        == collect_sorted_rows(docs)[: len(clean)]
    )


@pytest.mark.parametrize("n_junk", [30, 54], ids=["a third", "nearly half"])
@pytest.mark.parametrize("near_copies", [False, True], ids=["distinct", "near copies"])
def test_large_low_quality_source_does_not_widen_bounds(documents, n_junk, near_copies):
    rng = Random(16)
    clean = [generate_text(rng, 200) for _ in range(60)]
    shared_prefix = generate_text(rng, 195)
    # The low-quality texts are synthetic.
    list_texts = [
        f"{shared_prefix if near_copies else generate_text(rng, 195)} {generate_text(rng, 5)}"
        for _ in range(n_junk)
    ]
    rows = [
        *(("books", text) for text in clean),
        *(("lists", text.replace(" ", " | ")) for text in list_texts),
    ]
    docs = documents(
        [
            {"doc_id": doc_id, "lang": "xx", "source": source, "text": text}
            for doc_id, (source, text) in enumerate(rows)
        ]
    )
    assert (
        collect_sorted_rows(drop_low_quality(docs, default_vocabularies()))
        == collect_sorted_rows(docs)[: len(clean)]
    )


def test_high_variance_language_widens_bounds_up_to_a_limit(documents):
    rng = Random(18)
    docs = documents(
        [
            {"doc_id": doc_id, "lang": "xx", "text": generate_text(rng, 60)}
            for doc_id in range(201)
        ]
    )
    rules = QualityRules(margins=((0.05, 0.05), (1.0, 1.0), (math.inf, math.inf)))
    rows = evaluate_quality(docs, default_vocabularies(), rules).collect()
    all_values = [row.chars_per_token for row in rows]
    kept_values = [row.chars_per_token for row in rows if row.kept]
    assert (
        0.1
        < max(kept_values) - min(kept_values)
        <= 0.15
        < max(all_values) - min(all_values)
    )


def test_filter_avoids_shuffling_text_and_preserves_conflicting_columns(frame, capsys):
    clean_row = (1, "xx", generate_text(Random(15), 200), "mine", "no", 7)
    schema = (
        "doc_id bigint, lang string, text string, row string, kept string, n_words int"
    )
    filtered_df = drop_low_quality(
        frame(schema, [clean_row, clean_row, (2, None, None, None, None, None)]),
        default_vocabularies(),
    )
    filtered_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert collect_sorted_rows(filtered_df) == [clean_row, clean_row]
