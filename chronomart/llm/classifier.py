"""A text classifier on learned subword embeddings (Joulin and others, 2017; Bojanowski and others, 2017).

A word's vector is the mean of the hashed embeddings of the word itself and its character n-grams. A
document's vector is the mean over its tokens, and a softmax layer converts it to class probabilities.
The tokens also include an end-of-text marker, which has more weight in shorter texts, and a repeat marker
for each repetition of a recent word, since a bag of words cannot otherwise capture repetition.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronomart.llm.arrays import (
    GOLDEN_RATIO,
    binary_rows,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
)
from chronomart.llm.frames import apply_text_kernel
from chronomart.llm.stored_models import read_model, write_model
from chronomart.llm.words import Words, code_points, hash_words
from chronomart.scratch import materialize

NGRAM_LENGTHS = (2, 3, 4)
REPEAT_DISTANCES = (1, 2, 3)
# The first rows of the embedding table are reserved for the end-of-text and repeat markers.
N_MARKERS = 1 + len(REPEAT_DISTANCES)

# A text's distinct embedding row indices and their weights.
FeatureBag = tuple[np.ndarray, np.ndarray]
BAG_COLUMNS = "rows binary, weights binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Attributes:
        max_examples: Maximum number of labelled rows to train on, sampled by a hash of the id.
        max_sample_bytes: Memory limit for the sample's features. Examples are dropped to fit, never truncated.
        steps: Total number of single-example updates, over as many epochs as needed.
    """

    bucket_bits: int = 18
    dimensions: int = 8
    max_examples: int = 5000
    max_sample_bytes: int = 128 << 20
    steps: int = 10000
    learning_rate: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class Classifier:
    """Model weights: an ``embeddings`` row per marker and hash bucket, plus the softmax ``output`` and ``bias``."""

    bucket_bits: int
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    n_classes: int,
    config: TrainingConfig = TrainingConfig(),
) -> Classifier:
    """Fit a classifier to ``labels``, which has a ``doc_id`` and a ``label`` from 0 to ``n_classes - 1``.

    Labels that are out of range, null or have no matching document are ignored. Rows are deduplicated, and
    a document with two labels is an example of both. With no examples, all classes are equally likely.
    """
    sort_keys = [F.xxhash64("doc_id", F.lit(config.seed)), "doc_id", "label"]
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        F.col("label").between(0, n_classes - 1)
    )
    matched_labels = valid_labels.distinct().join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(*sort_keys).limit(config.max_examples)
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    featurise = partial(bags_of_features, bucket_bits=config.bucket_bits)
    bags = materialize(
        apply_text_kernel(texts, featurise, BAG_COLUMNS).drop("text").distinct(),
        "examples",
    )

    sizes = bags.groupBy("doc_id", "label").agg(
        F.sum(2 * F.length("rows")).alias("size")
    )
    cumulative_sizes = sizes.withColumn(
        "size", F.sum("size").over(Window.orderBy(*sort_keys))
    )
    within_budget = cumulative_sizes.filter(F.col("size") <= config.max_sample_bytes)
    examples = sorted(
        bags.join(
            F.broadcast(within_budget), ["doc_id", "label"], "left_semi"
        ).toLocalIterator()
    )
    features = [
        (np.frombuffer(row.rows, np.int32), np.frombuffer(row.weights, np.float32))
        for row in examples
    ]
    return fit(features, [row.label for row in examples], n_classes, config)


def classify(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add a column of class ``probabilities``. Null or empty text is scored on the end-of-text marker alone."""
    # The layers are linear, so the output projection of each embedding row can be precomputed.
    broadcast_logits = docs.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray((model.embeddings @ model.output).T)
    )
    bucket_bits, bias = model.bucket_bits, model.bias

    def predict(texts: pa.Array) -> dict[str, list]:
        tokens = _TokenizedBatch.of(texts, bucket_bits)
        logits = np.stack(
            [tokens.means(class_logits) for class_logits in broadcast_logits.value],
            axis=1,
        )
        return {"probabilities": _softmax(logits + bias).tolist()}

    return apply_text_kernel(docs, predict, "probabilities array<double>")


def save_classifier(spark: SparkSession, model: Classifier, path: str) -> None:
    """Save the model to the new directory ``path``, storing only the embedding rows updated in training."""
    rows = np.flatnonzero(model.embeddings.any(axis=1))
    offsets = np.arange(len(rows) + 1) * len(model.output)
    weights = pa.table(
        {
            "row": rows,
            "vector": pa.ListArray.from_arrays(offsets, model.embeddings[rows].ravel()),
        }
    )
    settings = {
        "bucket_bits": model.bucket_bits,
        "output": model.output.tolist(),
        "bias": model.bias.tolist(),
    }
    write_model(path, "classifier", spark.createDataFrame(weights), settings)


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load a model saved by ``save_classifier``. Its size depends on the bucket count, not the training data."""
    weights, settings = read_model(spark, path, "classifier")
    output, bias = (np.array(settings[name], np.float32) for name in ("output", "bias"))
    embeddings = np.zeros(
        (N_MARKERS + (1 << settings["bucket_bits"]), len(output)), np.float32
    )
    rows, vectors = weights.toArrow().columns
    embeddings[rows.to_numpy()] = (
        pc.list_flatten(vectors).to_numpy().reshape(-1, len(output))
    )
    return Classifier(settings["bucket_bits"], embeddings, output, bias)


def fit(
    features: list[FeatureBag],
    labels: list[int],
    n_classes: int,
    config: TrainingConfig,
) -> Classifier:
    """Minimise cross-entropy by stochastic gradient descent, with the learning rate decaying linearly to zero."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros(
        (N_MARKERS + (1 << config.bucket_bits), config.dimensions), np.float32
    )
    output = rng.normal(size=(config.dimensions, n_classes)).astype(np.float32)
    bias = np.zeros(n_classes, np.float32)
    example_order = (
        rng.permutation(np.arange(config.steps) % len(labels)).tolist()
        if labels
        else []
    )
    for step, example_idx in enumerate(example_order):
        learning_rate = config.learning_rate * (1 - step / config.steps)
        rows, weights = features[example_idx]
        vectors = embeddings.take(rows, axis=0)
        hidden = weights @ vectors
        error = _softmax(hidden @ output + bias)
        error[labels[example_idx]] -= 1
        embeddings[rows] = vectors - np.outer(weights, learning_rate * (output @ error))
        # Every example updates the whole dense layer, so it uses a lower learning rate than the sparse embeddings.
        output -= np.outer(hidden, learning_rate / config.dimensions * error)
        bias -= learning_rate / config.dimensions * error
    return Classifier(config.bucket_bits, embeddings, output, bias)


def bags_of_features(texts: pa.Array, bucket_bits: int) -> dict[str, pa.Array]:
    """Return each text's distinct embedding ``rows`` and their ``weights`` in its mean vector."""
    tokens = _TokenizedBatch.of(texts, bucket_bits)
    doc_word_keys, counts = np.unique(
        tokens.words.owners() << 32 | tokens.codes, return_counts=True
    )
    doc_indices = doc_word_keys >> 32
    codes = doc_word_keys & 0xFFFFFFFF
    sizes = np.diff(tokens.row_offsets)[codes]
    marker_docs, marker_ids = np.nonzero(tokens.markers)
    subword_keys = (
        np.repeat(doc_indices << 32, sizes)
        | tokens.rows[concat_ranges(tokens.row_offsets[codes], sizes)]
    )
    feature_keys, inverse = np.unique(
        np.append(subword_keys, marker_docs << 32 | marker_ids), return_inverse=True
    )
    weights = np.bincount(
        inverse,
        np.append(
            np.repeat(counts / sizes, sizes), tokens.markers[marker_docs, marker_ids]
        ),
    )
    weights /= tokens.totals()[feature_keys >> 32]
    offsets = run_offsets(feature_keys >> 32)
    return {
        "rows": binary_rows((feature_keys & 0xFFFFFFFF).astype(np.int32), offsets),
        "weights": binary_rows(weights.astype(np.float32), offsets),
    }


@dataclass(frozen=True)
class _TokenizedBatch:
    """A batch's ``words``, the embedding ``rows`` of each distinct word, and per-text counts of ``markers``."""

    words: Words
    codes: np.ndarray
    rows: np.ndarray
    row_offsets: np.ndarray
    markers: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, bucket_bits: int) -> _TokenizedBatch:
        words = Words.of(texts)
        vocabulary, codes = words.encoded()
        positions = concat_ranges(np.zeros(len(texts), np.int64), words.counts())
        repeat_masks = [
            (codes == np.roll(codes, lag)) & (positions >= lag)
            for lag in REPEAT_DISTANCES
        ]
        markers = np.stack(
            [
                np.ones(len(texts)),
                *(row_sums(mask, words.offsets) for mask in repeat_masks),
            ],
            axis=1,
        )
        return cls(words, codes, *_subword_rows(vocabulary, bucket_bits), markers)

    def totals(self) -> np.ndarray:
        return self.words.counts() + self.markers.sum(axis=1)

    def means(self, row_values: np.ndarray) -> np.ndarray:
        """Mean-pool ``row_values``, which has one value per embedding row, over each text's tokens."""
        word_means = row_sums(row_values[self.rows], self.row_offsets) / np.diff(
            self.row_offsets
        )
        marker_sums = (self.markers * row_values[:N_MARKERS]).sum(axis=1)
        return (
            row_sums(word_means[self.codes], self.words.offsets) + marker_sums
        ) / self.totals()


def _subword_rows(words: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding rows of each word and its space-padded character n-grams, with per-word offsets."""
    chars, lengths = code_points(pc.binary_join_element_wise("", words, "", " "))
    starts = sizes_to_offsets(lengths)[:-1]
    remaining_chars = np.repeat(starts + lengths, lengths) - np.arange(len(chars))
    # One column for the whole word, set at its first character, and one for each n-gram length.
    rows = np.zeros((len(chars), 1 + len(NGRAM_LENGTHS)), np.int32)
    rows[starts, 0] = N_MARKERS + (hash_words(words) >> (64 - bucket_bits))
    hashes = np.ones(len(chars), np.uint64)
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        hashes = (hashes ^ np.roll(chars, 1 - length)) * GOLDEN_RATIO
        if length in NGRAM_LENGTHS:
            buckets = (hashes >> (64 - bucket_bits)).astype(np.int32)
            rows[:, 1 + NGRAM_LENGTHS.index(length)] = (N_MARKERS + buckets) * (
                remaining_chars >= length
            )
    sizes = 1 + sum(np.maximum(lengths - length + 1, 0) for length in NGRAM_LENGTHS)
    return rows[rows > 0], sizes_to_offsets(sizes)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
