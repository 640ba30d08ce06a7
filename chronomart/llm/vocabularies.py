"""A common interface to public tokenizer vocabularies, with a per-task cache of tokenised words."""

from __future__ import annotations

import base64
import itertools
import json
import os
from abc import ABC, abstractmethod
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from chronomart.llm.arrays import (
    binary_rows,
    to_byte_buffer,
    sizes_to_offsets,
    concat_ranges,
)
from chronomart.llm.words import Words

# A flat array of token ids for several texts, and each text's offset into it.
Tokens = tuple[np.ndarray, np.ndarray]

# Per-task memory budget for the word-to-ids cache, and the overhead of each cache entry.
CACHE_BYTES = 96 << 20
CACHE_ENTRY_BYTES = 130

# Pre-tokenisation regex for rank files. Possessive and bounded quantifiers avoid a stack overflow on long runs.
RANK_FILE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s{1,65536}(?!\S)|\s"

# Leading bytes of non-ASCII Unicode spaces and of special tokens such as <|endoftext|>.
UNSAFE_AFTER_SPACE = (0xC2, 0xE1, 0xE2, 0xE3, ord("<"))
WORDS_PER_CALL = 200


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return a vocabulary's path in ``directory`` (default ``$TOKENIZER_DIR``). It must exist on every executor."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def open_vocabulary(path: str, specials_as_text: bool = True) -> Vocabulary:
    """Return a lazily loaded vocabulary for a ``.json``, ``.tiktoken`` or ``.model`` file.

    If ``specials_as_text`` is false, text matching a special token of a ``.json`` file is encoded as that token.
    """
    match os.path.splitext(path)[1]:
        case ".json":
            return JsonVocabulary(path, specials_as_text)
        case ".tiktoken":
            return RankVocabulary(path)
        case ".model":
            return SentencePieceVocabulary(path)
    raise ValueError(f"{path} is not a known kind of vocabulary file")


def expand_word_tokens(
    word_tokens: Tokens, codes: np.ndarray, offsets: np.ndarray
) -> Tokens:
    """Expand the tokens of distinct words into per-text tokens, given each text's dictionary-encoded words."""
    ids, starts = word_tokens
    sizes = np.diff(starts)[codes]
    return ids[concat_ranges(starts[codes], sizes)], sizes_to_offsets(sizes)[offsets]


class Vocabulary(ABC):
    """Base class for encoding texts as token ids."""

    def __init__(self, path: str):
        self.path = path
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

    def encode(self, texts: pa.Array) -> Tokens:
        """Return the token ids of each text, identical to the output of the underlying tokenizer library."""
        return self._tokenise(texts)

    def encode_words(self, words: pa.Array) -> Tokens:
        """Return the token ids of each distinct word as it would be encoded mid-sentence."""
        return self._recall(words)

    @property
    @abstractmethod
    def is_fallback(self) -> np.ndarray:
        """Mask of the byte-fallback ids, which encode characters that have no token of their own."""

    @abstractmethod
    def _library_ids(self, texts: list[str]) -> list[list[int]]:
        """Encode a batch of texts with the underlying tokenizer library."""

    def _tokenise(self, texts: pa.Array) -> Tokens:
        id_lists = self._library_ids(texts.to_numpy(zero_copy_only=False).tolist())
        offsets = sizes_to_offsets(
            np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        )
        return (
            np.fromiter(
                itertools.chain.from_iterable(id_lists), np.uint32, offsets[-1]
            ),
            offsets,
        )

    def _tokenise_new(self, words: pa.Array) -> Tokens:
        return self._tokenise(words)

    def _recall(self, words: pa.Array) -> Tokens:
        if self._memo_bytes > CACHE_BYTES:
            self._memo, self._memo_bytes = {}, 0
        cache_keys = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._memo.get, cache_keys)), pa.binary())
        is_new = cached_ids.is_null()
        new_words = words.filter(is_new)
        new_ids = binary_rows(*self._tokenise_new(new_words))
        self._memo.update(
            zip(cache_keys[np.asarray(is_new)], new_ids.to_numpy(zero_copy_only=False))
        )
        self._memo_bytes += (
            new_words.nbytes + new_ids.nbytes + CACHE_ENTRY_BYTES * len(new_words)
        )
        content, offsets = to_byte_buffer(
            pc.replace_with_mask(cached_ids, is_new, new_ids)
        )
        return content.view(np.uint32), offsets // 4


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece model."""

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_file=self.path)

    @cached_property
    def is_fallback(self) -> np.ndarray:
        ids = list(range(self._library.vocab_size()))
        return np.logical_or(self._library.is_byte(ids), self._library.is_unknown(ids))

    def _library_ids(self, texts: list[str]) -> list[list[int]]:
        return self._library.encode(texts, num_threads=1) if texts else []


class ByteLevelVocabulary(Vocabulary):
    """Byte-level BPE, in which a space followed by a visible character always starts a token.

    Texts can therefore be split, and words concatenated, at these boundaries without changing any token id.
    """

    @property
    @abstractmethod
    def _spellings(self) -> list[bytes]:
        """The bytes of each token, indexed by id."""

    def encode(self, texts: pa.Array) -> Tokens:
        content, offsets = to_byte_buffer(texts)
        is_boundary = _find_token_boundaries(content, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = Words(
            binary_rows(content, boundaries).view(pa.string()),
            np.searchsorted(boundaries, offsets),
        )
        distinct_words, codes = words.encoded()
        return expand_word_tokens(self._recall(distinct_words), codes, words.offsets)

    def encode_words(self, words: pa.Array) -> Tokens:
        return self._recall(pc.binary_join_element_wise("", words, " "))

    @cached_property
    def is_fallback(self) -> np.ndarray:
        return np.array(
            [
                token.decode(errors="ignore").encode() != token
                for token in self._spellings
            ]
        )

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.fromiter(map(len, self._spellings), np.int64)

    def _tokenise_new(self, words: pa.Array) -> Tokens:
        content, offsets = to_byte_buffer(words)
        is_chunk_start = ~_find_token_boundaries(content, offsets)[offsets]
        is_chunk_start[::WORDS_PER_CALL] = True
        ids, _ = self._tokenise(
            binary_rows(content, offsets[is_chunk_start]).view(pa.string())
        )
        return ids, np.searchsorted(sizes_to_offsets(self._sizes[ids]), offsets)


class RankVocabulary(ByteLevelVocabulary):
    """A tiktoken rank file: base64-encoded tokens with their merge ranks."""

    @cached_property
    def _spellings(self) -> list[bytes]:
        with open(self.path, "rb") as rank_file:
            ranked = sorted(
                (int(rank), base64.b64decode(token))
                for token, rank in map(bytes.split, rank_file)
            )
        return [token for _, token in ranked]

    @cached_property
    def _library(self) -> tiktoken.Encoding:
        ranks = {token: rank for rank, token in enumerate(self._spellings)}
        return tiktoken.Encoding(
            self.path,
            pat_str=RANK_FILE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def _library_ids(self, texts: list[str]) -> list[list[int]]:
        return list(map(self._library.encode_ordinary, texts))


class JsonVocabulary(ByteLevelVocabulary):
    """A Hugging Face ``tokenizers`` JSON file that defines plain byte-level BPE."""

    def __init__(self, path: str, specials_as_text: bool):
        super().__init__(path)
        self.specials_as_text = specials_as_text

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_file(self.path)
        pre_tokenizer = (
            json.loads(tokenizer.pre_tokenizer.__getstate__())
            if tokenizer.pre_tokenizer
            else {}
        )
        if (
            tokenizer.normalizer
            or not pre_tokenizer.get("use_regex")
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(
                f"{self.path} is not a byte-level vocabulary that leaves its input unchanged"
            )
        tokenizer.encode_special_tokens = self.specials_as_text
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return tokenizer

    @cached_property
    def _spellings(self) -> list[bytes]:
        # The file stores visible Latin-1 bytes as themselves and maps the rest to code points starting at U+0100.
        remapped_bytes = [
            byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
        ]
        to_bytes = dict(enumerate(remapped_bytes, start=256))
        added_tokens = self._library.get_added_tokens_decoder()
        tokens = enumerate(
            map(self._library.id_to_token, range(self._library.get_vocab_size()))
        )
        return [
            (
                token.encode()
                if i in added_tokens
                else token.translate(to_bytes).encode("latin-1")
            )
            for i, token in tokens
        ]

    def _library_ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._library.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def _find_token_boundaries(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces followed by a visible character in the same text, with an extra end entry."""
    is_visible = np.arange(256) > 0x20
    is_visible[list(UNSAFE_AFTER_SPACE)] = False
    spaces = np.flatnonzero(content[:-1] == 0x20)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[spaces[is_visible[content[spaces + 1]]]] = True
    is_boundary[offsets - 1] = False
    return is_boundary
