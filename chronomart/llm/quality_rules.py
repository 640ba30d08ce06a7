"""Quality filtering based on tokeniser fertility, with outlier bounds per language and script.

Public vocabularies are trained on ordinary prose, so low-quality text tokenises differently: symbols and
noise split into short tokens, broken encodings fall back to raw bytes, and lists and repetition have low
entropy. Typical values vary by language, so the bounds are set around each language's own median.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.llm.frames import document_key
from chronomart.llm.text_measures import compute_quality_measures
from chronomart.llm.vocabularies import (
    Vocabulary,
    open_vocabulary,
    resolve_vocabulary_path,
)
from chronomart.operators.skew import lookup_join
from chronomart.scratch import materialize

VOCABULARY_FILES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
MEASURES = ("chars_per_token", "fallback_share", "token_entropy")
PERCENTILES = [percent / 100 for percent in range(101)]

# Wide default bounds for MEASURES, used when a script has too few documents to fit its own.
LATIN_BOUNDS = ((1.3, 6.0), (0.0, 0.25), (4.5, math.inf))
OTHER_BOUNDS = ((0.2, 6.0), (0.0, 1.0), (2.0, math.inf))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    Attributes:
        min_words: Texts with fewer words fail the base rules.
        max_repeat_percent: Texts with a higher percentage of words in repeated windows fail the base rules.
        min_documents: Minimum number of distinct texts needed to fit bounds for a language or script.
        spreads: Distance from the median to each bound in interquartile ranges (IQR), or the margin if larger.
            The IQR is estimated as twice the distance to the nearer quartile, so one-sided outliers cannot inflate it.
        margins: For each of ``MEASURES``, the minimum distance from the median to the lower and upper bound.
        max_margins: Maximum distance from the median to a bound, as a multiple of the margin, regardless of spread.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_documents: int = 20
    spreads: float = 3.0
    margins: tuple[tuple[float, float], ...] = (
        (0.6, 0.6),
        (1.0, 0.1),
        (0.85, math.inf),
    )
    max_margins: float = 1.5


def default_vocabularies(tokenizer_dir: str | None = None) -> list[Vocabulary]:
    """Load the default vocabularies: one with byte fallback and one multilingual byte-level vocabulary."""
    return [
        open_vocabulary(resolve_vocabulary_path(name, tokenizer_dir))
        for name in VOCABULARY_FILES
    ]


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: QualityRules = QualityRules(),
    passthrough_cols: Sequence[Column] = (),
) -> DataFrame:
    """Return each input row's ``doc_id``, ``document`` key, measures, ``base_failed``, ``kept`` and ``reasons``.

    Bounds are fitted on the distinct texts that pass the base rules. They reflect the majority of those
    texts, so low-quality text is detected as long as it makes up less than half of a language. A document
    is checked against the bounds for its ``lang`` and script. If its language is null or too rare, it falls
    back to the script's bounds, then to fixed defaults. Texts that are null, empty or have no letters are rejected.
    ``passthrough_cols`` are also returned; they are materialized in shared scratch storage while bounds are fitted.
    """
    texts = docs.select(
        "doc_id", "lang", "text", document_key("lang"), *passthrough_cols
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    measures = (
        compute_quality_measures(texts, vocabularies)
        .drop("text")
        .withColumn("base_failed", base_failed)
    )
    measures = materialize(measures, "fertility")

    baseline = (
        measures.filter(~F.col("base_failed"))
        .select("document.digest", "lang", "script", *MEASURES)
        .distinct()
    )
    bounds = materialize(_fit_bounds(baseline, rules), "fertility-bands")
    language_bounds = bounds.filter(F.col("lang").isNotNull()).select(
        "script", "lang", F.col("bands").alias("of_language")
    )
    script_bounds = bounds.filter(F.col("lang").isNull()).select(
        "script", F.col("bands").alias("of_script")
    )
    with_bounds = lookup_join(
        measures, language_bounds, ["script", "lang"], ["document"]
    )
    with_bounds = lookup_join(with_bounds, script_bounds, ["script"], ["document"])

    default_bounds = F.when(
        F.col("script") == "latin", _bounds_struct(LATIN_BOUNDS)
    ).otherwise(_bounds_struct(OTHER_BOUNDS))
    effective_bounds = F.coalesce("of_language", "of_script", default_bounds)
    violations = {
        "base": F.col("base_failed"),
        "no_letters": F.col("script") == "none",
        **{
            name: ~F.col(name).between(
                effective_bounds[name]["low"], effective_bounds[name]["high"]
            )
            for name in MEASURES
        },
    }
    reasons = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in violations.items()))
    )
    return with_bounds.select(
        *measures.columns,
        (F.size(reasons) == 0).alias("kept"),
        reasons.alias("reasons"),
    )


def drop_low_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged.

    Rows are passed through with their measures, so no text is shuffled as long as the bounds can be broadcast.
    """
    return (
        evaluate_quality(docs, vocabularies, rules, [F.struct("*").alias("row")])
        .filter("kept")
        .select("row.*")
    )


def _bounds_struct(bounds: Sequence[tuple[Column | float, Column | float]]) -> Column:
    pairs = (
        F.struct(F.lit(low).alias("low"), F.lit(high).alias("high"))
        for low, high in bounds
    )
    return F.struct(*(pair.alias(name) for name, pair in zip(MEASURES, pairs)))


def _fit_bounds(baseline: DataFrame, rules: QualityRules) -> DataFrame:
    """Fit bounds (``bands``) per script and language. Rows with a null language hold the script-wide bounds."""
    exploded = baseline.withColumn(
        "lang", F.explode(F.array_distinct(F.array("lang", F.lit(None))))
    )
    # Round to limit the number of distinct values the exact percentile keeps in memory per group.
    percentiles = (
        F.percentile(F.round(name, 2), PERCENTILES).alias(name) for name in MEASURES
    )
    group_stats = exploded.groupBy("script", "lang").agg(
        F.count("*").alias("texts"), *percentiles
    )
    bounds = [
        _compute_measure_bounds(F.col(name), margins, rules)
        for name, margins in zip(MEASURES, rules.margins)
    ]
    return group_stats.filter(F.col("texts") >= rules.min_documents).select(
        "script", "lang", _bounds_struct(bounds).alias("bands")
    )


def _compute_measure_bounds(
    percentiles: Column, margins: tuple[float, float], rules: QualityRules
) -> tuple[Column, Column]:
    """Fit one measure's bounds on values within ``margins`` of the overall median, so outliers cannot skew them."""
    overall_median = percentiles[PERCENTILES.index(0.5)]
    inliers = F.filter(
        percentiles,
        lambda value: value.between(
            overall_median - margins[0], overall_median + margins[1]
        ),
    )
    q1, median, q3 = (
        inliers[F.round(quantile * (F.size(inliers) - 1)).cast("int")]
        for quantile in (0.25, 0.5, 0.75)
    )
    tolerance = rules.spreads * 2 * F.least(median - q1, q3 - median)
    below, above = (
        F.least(F.greatest(tolerance, F.lit(margin)), F.lit(rules.max_margins * margin))
        for margin in margins
    )
    return median - below, median + above
