from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from chronomart.llm.classifier import (
    TrainingConfig,
    bags_of_features,
    classify,
    fit,
    load_classifier,
    save_classifier,
    train_classifier,
)
from tests.comparison import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text

SMALL_TRAINING_CONFIG = TrainingConfig(bucket_bits=14, steps=2000)


def sample(rng: Random, label: int) -> str:
    """Generate text for a label: plain (0), with a suffix only subword features generalise (1), or with repeated words (2)."""
    words = generate_text(rng, 40).split()
    return " ".join(
        [
            words,
            [f"{word}%%" for word in words],
            [word for word in words[:10] for _ in range(4)],
        ][label]
    )


@pytest.fixture(scope="module")
def labels(frame, shuffling_spark):
    return lambda rows: frame("doc_id bigint, label int", rows, shuffling_spark)


@pytest.fixture(scope="module")
def model(documents, labels):
    rng = Random(9)
    valid_labels = [(doc_id, doc_id % 3) for doc_id in range(90)]
    ignored_labels = [(0, None), (1, 7), (None, 1), (999, 0), (2, 2)]
    return train_classifier(
        documents([sample(rng, label) for _, label in valid_labels]),
        labels(valid_labels + ignored_labels),
        3,
        SMALL_TRAINING_CONFIG,
    )


def test_classifies_unseen_texts_correctly(model, documents):
    rng = Random(10)
    unseen_docs = documents([sample(rng, doc_id % 3) for doc_id in range(60)])
    predictions = collect_sorted_rows(
        classify(unseen_docs, model).select("doc_id", "probabilities")
    )
    assert all(probabilities[doc_id % 3] > 0.7 for doc_id, probabilities in predictions)


def test_inference_matches_training_forward_pass(model, documents):
    bags = bags_of_features(
        pa.array([text or "" for text in EDGE_CASE_TEXTS]),
        SMALL_TRAINING_CONFIG.bucket_bits,
    )
    predictions = collect_sorted_rows(
        classify(documents(EDGE_CASE_TEXTS), model).select("doc_id", "probabilities")
    )
    for (_, probabilities), feature_ids, weights in zip(
        predictions, bags["rows"].to_pylist(), bags["weights"].to_pylist(), strict=True
    ):
        weights = np.frombuffer(weights, np.float32)
        exp_logits = np.exp(
            weights
            @ model.embeddings[np.frombuffer(feature_ids, np.int32)]
            @ model.output
            + model.bias
        )
        assert weights.sum() == pytest.approx(1, abs=1e-5)
        assert probabilities == pytest.approx(exp_logits / exp_logits.sum(), abs=1e-4)


def test_training_sample_is_bounded_and_independent_of_row_order(documents, labels):
    rows = [{"doc_id": doc_id, "text": chr(0x4E00 + doc_id)} for doc_id in range(40)]
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(40)]
    config = TrainingConfig(max_examples=5, steps=50)
    forward_model, reversed_model = (
        train_classifier(documents(rows[::step]), labels(label_rows[::step]), 2, config)
        for step in (1, -1)
    )
    assert np.array_equal(forward_model.embeddings, reversed_model.embeddings)
    # One embedding for the end token, plus four per example: the word, its two bigrams and its trigram.
    assert forward_model.embeddings.any(axis=1).sum() == 1 + 5 * 4


def test_empty_training_sample_gives_uniform_probabilities(documents, labels):
    docs = documents(["text"])
    model = train_classifier(
        docs, labels([(0, 1)]), 2, TrainingConfig(bucket_bits=8, max_sample_bytes=1)
    )
    assert collect_sorted_rows(classify(docs, model).select("probabilities")) == [
        ([0.5, 0.5],)
    ]


def test_saved_model_round_trips_and_is_never_overwritten(spark, model, tmp_path):
    for name, classifier in {
        "trained": model,
        "untrained": fit([], [], 2, SMALL_TRAINING_CONFIG),
    }.items():
        save_classifier(spark, classifier, str(tmp_path / name))
        np.testing.assert_equal(
            vars(load_classifier(spark, str(tmp_path / name))), vars(classifier)
        )
    with pytest.raises(AnalysisException, match="already exists"):
        save_classifier(spark, model, str(tmp_path / "untrained"))
    with pytest.raises(ValueError, match="no complete classifier"):
        load_classifier(spark, str(tmp_path))
