"""Four-tier classification of scores such as points per game, film ratings and yearly spend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered from highest to lowest tier.
TIER_LABELS = ("star", "good", "average", "bad")


def classify_tier(
    score: Column, thresholds: Sequence[float], labels: Sequence[str] = TIER_LABELS
) -> Column:
    """Return the label of the first threshold that ``score`` strictly exceeds, or else the last label.

    Null and NaN scores get the last label.
    """
    if len(labels) != len(thresholds) + 1:
        raise ValueError("give one label per threshold, and one for the rest")
    if list(thresholds) != sorted(thresholds, reverse=True):
        raise ValueError("thresholds must descend")
    tier = F.when(F.isnan(score), labels[-1])
    for threshold, label in zip(thresholds, labels):
        tier = tier.when(score > threshold, label)
    return tier.otherwise(labels[-1])
