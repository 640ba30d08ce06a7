"""Test data and text helpers. All texts, including the malformed ones, are synthetic."""

from __future__ import annotations

import re
import string
from random import Random

DOCUMENT_COLUMNS = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS",
    " leading and trailing \n",
    "ÉCOLE école no split 　 \u0085here",
    "李 小龍 \U0001f600\U0001f600 it's we'll 1234 5",
    "a\x00b \x1c c     d \n\n e",
    "x <|endoftext|> y\n <|endoftext|>z ",
    "same line\r\nsame line\r\n\r\nsame line",
]

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "an ber con de el for ga hi in jo ka lu men no or pre qui ra st tion ul ver wa ex yo zi".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def generate_text(rng: Random, n_words: int) -> str:
    """Generate ``n_words`` space-separated random words of one to three syllables each."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
