from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from chronomart.llm.bloom_counts import (
    build_filter,
    hashes_to_filter_keys,
    fingerprints_to_filter_keys,
    probe_levels,
    hashes_to_shards,
    filter_keys_to_shards,
)
from chronomart.llm.language_model import (
    Smoothing,
    score_documents,
    train_language_model,
)
from tests.comparison import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, ascii_lower, words_of

END_TOKEN = None


def tokenize(text: str | None) -> list[str | None]:
    return [*words_of(ascii_lower(text)), END_TOKEN]


def generate_markov_text(rng: Random, n_words: int) -> str:
    """Generate text in which each word has only two possible successors."""
    word_ids = [rng.randrange(60)]
    while len(word_ids) < n_words:
        word_ids.append((7 * word_ids[-1] + rng.randrange(2)) % 60)
    return " ".join(f"w{word_id}" for word_id in word_ids)


def brute_force_score(
    text: str | None, training_texts: list[str | None], smoothing: Smoothing
) -> float:
    """Compute the reference log10 probability from quantised n-gram counts, without a Bloom filter."""

    def extract_ngrams(document: str | None) -> list[list[tuple]]:
        padded = [END_TOKEN, *tokenize(document)]
        ends = range(2, len(padded) + 1)
        return [
            [
                tuple(padded[end - n : end])
                for n in range(1, min(smoothing.order, end) + 1)
            ]
            for end in ends
        ]

    exact_counts = Counter(
        ngram
        for document in training_texts
        for ngrams in extract_ngrams(document)
        for ngram in ngrams
    )
    quantised_counts = Counter(
        {
            ngram: (3 * 2 ** (count.bit_length() - 1) - 1) / 2
            for ngram, count in exact_counts.items()
        }
    )
    unigram_denominator = 1 + sum(
        count + 1 for ngram, count in exact_counts.items() if len(ngram) == 1
    )
    score = 0.0
    for unigram, *higher_order_ngrams in extract_ngrams(text):
        probability = (quantised_counts[unigram] + 1) / unigram_denominator
        for ngram in higher_order_ngrams:
            if context_count := quantised_counts[ngram[:-1]]:
                weight = (
                    smoothing.max_weight
                    * context_count
                    / (context_count + smoothing.prior_count)
                )
                probability = (
                    weight * quantised_counts[ngram] / context_count
                    + (1 - weight) * probability
                )
        score += math.log10(probability)
    return score


def test_bloom_filter_never_underestimates_and_rarely_overestimates_counts():
    rng = np.random.default_rng(0)
    keys = rng.integers(2**64, size=20_000, dtype=np.uint64)
    counts = rng.zipf(1.5, 20_000)
    counts[10_000:] = 0
    filter_words = build_filter(keys[:10_000], counts[:10_000], bits_per_entry=10)
    level_errors = (
        probe_levels(
            filter_words,
            np.zeros(20_000, int),
            np.full(20_000, len(filter_words)),
            keys,
        )
        - np.frexp(counts)[1]
    )
    assert level_errors.min() == 0
    assert level_errors.mean() < 0.03


def test_filter_keys_round_trip_through_shard_and_fingerprint_and_rarely_collide():
    hashes = np.random.default_rng(1).integers(2**64, size=6_000_000, dtype=np.uint64)
    keys = hashes_to_filter_keys(hashes, n_shards=2)
    assert np.array_equal(filter_keys_to_shards(keys), hashes_to_shards(hashes, 2))
    assert np.array_equal(
        fingerprints_to_filter_keys(
            filter_keys_to_shards(keys), keys.astype(np.uint32)
        ),
        keys,
    )
    assert np.mean(np.diff(np.sort(keys)) == 0) < 0.001


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_brute_force_with_and_without_broadcast(documents, order):
    rng = Random(4)
    smoothing = Smoothing(order, prior_count=2.0)
    training_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_markov_text(rng, 40) for _ in range(12)),
    ]
    texts = [*training_texts, "never seen W1 w7", generate_markov_text(rng, 30)]
    model = train_language_model(
        documents(training_texts), smoothing, bits_per_entry=4096, shard_text_bytes=20
    )
    counts = Counter(token for text in training_texts for token in tokenize(text))
    assert (model.n_tokens, model.n_types) == (counts.total(), len(counts))

    scored = collect_sorted_rows(score_documents(documents(texts), model))
    assert (
        collect_sorted_rows(
            score_documents(documents(texts), model, max_broadcast_bytes=0)
        )
        == scored
    )
    for text, (_, n_tokens, n_known, base_score, score) in zip(
        texts, scored, strict=True
    ):
        token_counts = [counts[token] for token in tokenize(text)]
        assert (n_tokens, n_known) == (len(token_counts), sum(map(bool, token_counts)))
        assert base_score == pytest.approx(
            sum(
                math.log10((c + 1) / (counts.total() + len(counts) + 1))
                for c in token_counts
            )
        )
        assert score == pytest.approx(
            brute_force_score(text, training_texts, smoothing)
        )


def test_unseen_text_scores_above_baseline_and_shuffled_text(documents):
    rng = Random(5)
    model = train_language_model(
        documents([generate_markov_text(rng, 200) for _ in range(50)])
    )
    text = generate_markov_text(rng, 200)
    unseen_docs = documents([text, " ".join(rng.sample(text.split(), 200))])
    ordered, shuffled = sorted(score_documents(unseen_docs, model).collect())
    assert (
        shuffled.score < ordered.base_score < 0.6 * ordered.base_score < ordered.score
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [0, -1], ids=["broadcast", "at the shards"]
)
def test_model_trained_on_empty_corpus_scores_zero(documents, max_broadcast_bytes):
    scored = score_documents(
        documents(["a b", None]),
        train_language_model(documents([])),
        max_broadcast_bytes,
    )
    assert collect_sorted_rows(scored) == [(0, 3, 0, 0, 0), (1, 1, 0, 0, 0)]
