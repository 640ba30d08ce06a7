"""String cleaning and normalisation."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(value: Column) -> Column:
    """Replace empty and space-only strings with null, leaving other values unchanged."""
    return F.when(F.trim(value.cast("string")) != "", value)


def normalize_text(text: Column) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return F.lower(F.trim(text))


def match_label(text: Column, labels: Sequence[str]) -> Column:
    """Return the label that matches the text, ignoring case and surrounding spaces, or null if none does."""
    return F.coalesce(
        *(
            F.when(text.rlike(rf"(?i)\A *{re.escape(label)} *\z"), label)
            for label in labels
        )
    )
