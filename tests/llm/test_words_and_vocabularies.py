from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chronomart.llm.arrays import bounded_slices
from chronomart.llm.vocabularies import open_vocabulary, resolve_vocabulary_path
from chronomart.llm.words import Words
from tests.llm.texts import EDGE_CASE_TEXTS, words_of

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1f",
    "a",
    "é",
    "李",
    "1",
    "'s",
    ".",
    "<|endoftext|>",
    "the",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=6
)
NON_NULL_EDGE_CASE_TEXTS = [text or "" for text in EDGE_CASE_TEXTS]


def rows(values, offsets) -> list[list]:
    return [list(values[start:stop]) for start, stop in zip(offsets, offsets[1:])]


@given(TEXTS | st.lists(st.text()))
@example(NON_NULL_EDGE_CASE_TEXTS)
@settings(deadline=None)
def test_word_splitting_matches_regex_on_sliced_array(texts):
    words = Words.of(pa.array(["before", *texts])[1:])
    assert rows(words.values.to_pylist(), words.offsets) == list(map(words_of, texts))


def test_bounded_slices_respect_limit_without_splitting_rows():
    assert list(bounded_slices(np.array([2, 3, 9, 0, 5, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


@pytest.mark.parametrize(
    ("name", "specials_as_text"),
    [
        ("byte_bpe_50k.json", True),
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.tiktoken", True),
    ],
)
def test_cached_word_encoding_matches_full_text_encoding(name, specials_as_text):
    vocabulary = open_vocabulary(resolve_vocabulary_path(name), specials_as_text)
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = specials_as_text

    @given(TEXTS)
    @example(NON_NULL_EDGE_CASE_TEXTS)
    @settings(deadline=None)
    def assert_encodings_match(texts):
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert rows(*vocabulary.encode(pa.array(texts, pa.string()))) == expected

    assert_encodings_match()


def test_per_word_encoding_matches_sentence_encoding():
    path = resolve_vocabulary_path("piece_bpe_32k.model")
    words = ["Hello,", "Žan", "\U0001f9ff"]
    vocabulary = open_vocabulary(path)
    for _ in range(2):
        ids, _ = vocabulary.encode_words(pa.array(words))
        assert ids.tolist() == sentencepiece.SentencePieceProcessor(
            model_file=path
        ).encode(" ".join(words))
    assert vocabulary.is_fallback[ids].sum() == 4


@pytest.mark.parametrize("letter", ["x", " "])
def test_tokenises_million_character_run(letter):
    vocabulary = open_vocabulary(resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    assert len(vocabulary.encode(pa.array([letter * 1_100_000 + "!"]))[0]) > 1000


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "README.md"])
def test_rejects_unsupported_vocabulary_formats(name):
    with pytest.raises(ValueError, match="is not a"):
        open_vocabulary(resolve_vocabulary_path(name)).encode(pa.array(["text"]))
