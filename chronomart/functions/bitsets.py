"""Integer sets stored as sparse bitmaps, with one 64-bit word per 64 consecutive integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_index(number: Column) -> Column:
    """Return the index of the word that contains the number's bit."""
    return F.shiftright(number, 6)


def bit_mask(number: Column) -> Column:
    """Return a word with only the number's bit set. Use ``bit_or`` for union and ``bit_count`` for cardinality."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(number, F.lit(64)).cast("int")
    )


def run_length(word: Column, position: Column) -> Column:
    """Count the consecutive set bits from ``position`` upward. The top two bits must be clear."""
    shifted = F.call_function("shiftright", word, position)
    return F.bit_count(shifted.bitwiseAND(F.bitwise_not(shifted + 1)))
