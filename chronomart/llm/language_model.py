"""Text scoring with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

A text is tokenized into ASCII-lowercased words followed by an end token, which also serves as the
context of the first word. Every n-gram of the training texts is counted, without pruning. Alongside the
filter, the model stores exact unigram counts, keyed by 64-bit hash, as a baseline to compare the
filter's scores against.

A model within the broadcast limit is broadcast to the executors, so scoring needs no shuffle. A larger one
stays sharded, and lookup requests are shuffled to the shards. Both strategies give the same scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.llm.arrays import (
    GOLDEN_RATIO,
    binary_rows,
    extend_hashes,
    to_byte_buffer,
    concat_ranges,
    row_sums,
    run_offsets,
)
from chronomart.llm.bloom_counts import (
    build_filter,
    estimate_counts,
    hashes_to_filter_keys,
    fingerprints_to_filter_keys,
    probe_levels,
    hashes_to_shards,
    filter_keys_to_shards,
)
from chronomart.llm.stored_models import read_model, write_model
from chronomart.llm.words import Words, iter_text_slices, valid_utf8_text, hash_words
from chronomart.scratch import materialize

END_TOKEN = GOLDEN_RATIO
# Approximate training text size per shard, and the number of n-grams a task buffers before flushing partial counts.
SHARD_TEXT_BYTES = 16 << 20
MAX_PENDING_KEYS = 6 << 20
MAX_BROADCAST_BYTES = 256 << 20
# Above the broadcast limit, texts are looked up in bundles of this size. Larger bundles mean fewer duplicate lookups.
BUNDLE_BYTES = 16 << 20
BUNDLE_COMPRESSION_LEVEL = 7

SCORE_COLUMNS = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_SHARD_COLUMNS = "shard long, filter binary, tokens binary, token_counts binary, n_tokens long, n_types long"
_LOOKUP_REQUEST_COLUMNS = (
    "shard long, bundle long, asked_tokens binary, asked_grams binary"
)
_LOOKUP_RESPONSE_COLUMNS = "shard long, bundle long, token_counts binary, token_levels binary, gram_levels binary"


@dataclass(frozen=True)
class Smoothing:
    """Settings for interpolating each n-gram order with the next lower one, down to add-one smoothed unigrams.

    A context seen ``c`` times gives its own estimate the weight ``max_weight * c / (c + prior_count)``.
    """

    order: int = 2
    max_weight: float = 0.5
    prior_count: float = 100.0


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: one materialized row per shard, plus the total and distinct training token counts."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    n_tokens: int
    n_types: int
    smoothing: Smoothing


def train_language_model(
    docs: DataFrame,
    smoothing: Smoothing = Smoothing(),
    bits_per_entry: int = 10,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> LanguageModel:
    """Train a model on the n-gram counts of ``docs``. Null texts count as empty, and rows are not deduplicated."""
    texts = docs.select(valid_utf8_text())
    text_bytes = docs.select(F.sum(F.octet_length("text"))).first()[0] or 1
    n_shards = math.ceil(text_bytes / shard_text_bytes)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[_NGrams] = []
        for batch in batches:
            for _, text_slice in iter_text_slices(batch["text"]):
                pending.append(_NGrams.of(text_slice, smoothing.order))
                if sum(ngrams.keys.size for ngrams in pending) >= MAX_PENDING_KEYS:
                    yield from _compute_partial_counts(pending, n_shards)
                    pending = []
        if pending:
            yield from _compute_partial_counts(pending, n_shards)

    def build_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        unigrams, higher_order = (
            (np.empty(0, dtype), np.empty(0, np.int64))
            for dtype in (np.uint64, np.uint32)
        )
        for batch in batches:
            unigrams = _merge_counts(unigrams, batch.filter(batch["is_single"]))
            higher_order = _merge_counts(
                higher_order, batch.filter(pc.invert(batch["is_single"]))
            )
        shard, (tokens, counts), (fingerprints, ngram_counts) = (
            key[0].as_py(),
            unigrams,
            higher_order,
        )
        keys = np.concatenate(
            [
                hashes_to_filter_keys(tokens, n_shards),
                fingerprints_to_filter_keys(shard, fingerprints),
            ]
        )
        filter_words = build_filter(
            keys, np.concatenate([counts, ngram_counts]), bits_per_entry
        )
        blobs = {
            "filter": filter_words.tobytes(),
            "tokens": tokens.tobytes(),
            "token_counts": counts.tobytes(),
        }
        totals = {"n_tokens": int(counts.sum()), "n_types": len(tokens)}
        yield pa.RecordBatch.from_pylist([{"shard": shard, **blobs, **totals}])

    partial_counts = texts.mapInArrow(
        count_ngrams, "shard long, is_single boolean, keys binary, counts binary"
    )
    shards = materialize(
        partial_counts.groupBy("shard").applyInArrow(build_shard, _SHARD_COLUMNS),
        "language-model",
    )
    shard_bytes = F.length("filter") + 16 * F.col("n_types")
    totals = shards.select(
        *(
            F.coalesce(F.sum(column), F.lit(0))
            for column in (shard_bytes, "n_tokens", "n_types")
        )
    ).first()
    return LanguageModel(shards, n_shards, *totals, smoothing)


def save_language_model(model: LanguageModel, path: str) -> None:
    """Save the model to the new directory ``path``. The executors copy the shards."""
    settings = vars(model) | {"smoothing": asdict(model.smoothing)}
    write_model(path, "language-model", settings.pop("shards"), settings)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model that ``save_language_model`` saved to ``path``."""
    shards, settings = read_model(spark, path, "language-model")
    return LanguageModel(
        shards, **settings | {"smoothing": Smoothing(**settings["smoothing"])}
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, the in-vocabulary token count (``n_known``) and two scores per input row.

    ``score`` is the text's log10 probability under the model. ``base_score`` is its log10 probability under
    the exact unigram counts with add-one smoothing. A null or empty text consists of just the end token.
    If the model was trained on an empty corpus, both scores are 0.
    """
    scorer = _Scorer(model.smoothing, model.n_shards, model.n_tokens, model.n_types)
    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_text())
    if model.n_bytes > max_broadcast_bytes:
        return _score_with_sharded_lookup(texts, model, scorer)
    store = _ShardStore.of(model.shards.toLocalIterator(), model.n_shards)
    store_bc = docs.sparkSession.sparkContext.broadcast(vars(store))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, text_slice in iter_text_slices(batch["text"]):
                yield scorer.score(
                    batch["doc_id"][row_slice],
                    text_slice,
                    _ShardStore(**store_bc.value).look_up,
                )

    return texts.mapInArrow(score_batches, SCORE_COLUMNS)


@dataclass(frozen=True)
class _NGrams:
    """N-gram hashes for a batch of texts: ``keys[n - 1, i]`` hashes the ``n``-gram ending at token ``i``."""

    keys: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> _NGrams:
        words = Words.of(pc.ascii_lower(texts))
        vocabulary, token_ids = words.encoded()
        keys = [
            np.insert(hash_words(vocabulary)[token_ids], words.offsets[1:], END_TOKEN)
        ]
        while len(keys) < order:
            keys.append(extend_hashes(np.roll(keys[-1], 1), keys[0]))
        return cls(np.stack(keys), words.offsets + np.arange(len(words.offsets)))

    def is_whole(self, n: int) -> np.ndarray:
        """Return a mask of the ``n``-grams that start no earlier than the end token preceding their text."""
        return (
            concat_ranges(np.zeros_like(self.offsets[1:]), np.diff(self.offsets))
            >= n - 2
        )


class _LookupResult(NamedTuple):
    """Exact counts and filter levels for the requested unigrams, and filter levels for the higher-order n-grams."""

    token_counts: np.ndarray
    token_levels: np.ndarray
    gram_levels: np.ndarray


@dataclass(frozen=True)
class _ShardStore:
    """In-memory store of some or all of a model's shards. Missing shards are treated as empty."""

    n_shards: int
    numbers: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    words: np.ndarray
    tokens: np.ndarray
    token_counts: np.ndarray

    @classmethod
    def of(cls, rows: Iterable[Mapping], n_shards: int) -> _ShardStore:
        filter_bytes = bytearray()
        shard_ranges = [(n_shards, 0, 0)]
        unigram_tables = []
        for row in rows:
            shard_ranges.append(
                (row["shard"], len(filter_bytes) // 8, len(row["filter"]) // 8)
            )
            unigram_tables.append((row["shard"], row["tokens"], row["token_counts"]))
            filter_bytes += row["filter"]
        # Append a sentinel (maximum key, zero count) so that every binary search stays in bounds.
        _, tokens, counts = zip(
            *sorted(unigram_tables), (n_shards, b"\xff" * 8, bytes(8))
        )
        return cls(
            n_shards,
            *np.array(sorted(shard_ranges)).T,
            np.frombuffer(filter_bytes, np.uint64),
            np.frombuffer(b"".join(tokens), np.uint64),
            np.frombuffer(b"".join(counts), np.int64),
        )

    def look_up(self, tokens: np.ndarray, ngram_keys: np.ndarray) -> _LookupResult:
        """Look up unigrams by hash and higher-order n-grams by filter key."""
        idx = np.searchsorted(self.tokens, tokens)
        exact_counts = self.token_counts[idx] * (self.tokens[idx] == tokens)
        return _LookupResult(
            exact_counts,
            self._levels(hashes_to_filter_keys(tokens, self.n_shards)),
            self._levels(ngram_keys),
        )

    def _levels(self, keys: np.ndarray) -> np.ndarray:
        shards = filter_keys_to_shards(keys)
        idx = np.searchsorted(self.numbers, shards)
        return probe_levels(
            self.words,
            self.starts[idx],
            self.sizes[idx] * (self.numbers[idx] == shards),
            keys,
        )


@dataclass(frozen=True)
class _Scorer:
    smoothing: Smoothing
    n_shards: int
    n_tokens: int
    n_types: int

    def score(
        self,
        doc_ids: pa.Array,
        texts: pa.Array,
        lookup_fn: Callable[..., _LookupResult],
    ) -> pa.RecordBatch:
        """Score texts, calling ``lookup_fn`` with their sorted, distinct unigrams and higher-order n-grams."""
        ngrams = _NGrams.of(texts, self.smoothing.order)
        tokens, token_idx = np.unique(ngrams.keys[0], return_inverse=True)
        ngram_keys, ngram_idx = np.unique(
            hashes_to_filter_keys(ngrams.keys[1:], self.n_shards), return_inverse=True
        )
        result = lookup_fn(tokens, ngram_keys)
        exact_counts = result.token_counts[token_idx]
        counts = estimate_counts(
            np.vstack([result.token_levels[token_idx], result.gram_levels[ngram_idx]])
        )
        smoothed_total = self.n_tokens + self.n_types + 1
        probs = np.minimum(1.0, (counts[0] + 1) / smoothed_total)
        for n in range(2, self.smoothing.order + 1):
            context_counts = np.roll(counts[n - 2], 1) * ngrams.is_whole(n)
            # An n-gram is no more frequent than its prefix or suffix; this cap removes most false positives.
            counts[n - 1] = np.minimum.reduce(
                [counts[n - 1], counts[n - 2], context_counts]
            )
            weight_per_count = self.smoothing.max_weight / (
                context_counts + self.smoothing.prior_count
            )
            probs = (
                weight_per_count * counts[n - 1]
                + (1 - weight_per_count * context_counts) * probs
            )
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": np.diff(ngrams.offsets),
                "n_known": row_sums(exact_counts > 0, ngrams.offsets),
                "base_score": row_sums(
                    np.log10((exact_counts + 1) / smoothed_total), ngrams.offsets
                ),
                "score": row_sums(np.log10(probs), ngrams.offsets),
            }
        )


def _compute_partial_counts(
    pending: list[_NGrams], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts per shard: unigrams by their full hash, higher-order n-grams by their fingerprint."""
    for n in range(1, len(pending[0].keys) + 1):
        if n == 1:
            keys, counts = np.unique(
                np.concatenate([ngrams.keys[0] for ngrams in pending]),
                return_counts=True,
            )
            shards = hashes_to_shards(keys, n_shards)
        else:
            filter_keys = np.concatenate(
                [
                    hashes_to_filter_keys(
                        ngrams.keys[n - 1][ngrams.is_whole(n)], n_shards
                    )
                    for ngrams in pending
                ]
            )
            keys, counts = np.unique(filter_keys, return_counts=True)
            shards = filter_keys_to_shards(keys)
            keys = keys.astype(np.uint32)
        offsets = run_offsets(shards)
        blobs = {
            "keys": binary_rows(keys, offsets),
            "counts": binary_rows(counts.astype(np.uint32), offsets),
        }
        yield pa.record_batch(
            {
                "shard": shards[offsets[:-1]],
                "is_single": np.full(len(offsets) - 1, n == 1),
                **blobs,
            }
        )


def _merge_counts(
    acc: tuple[np.ndarray, np.ndarray], batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([acc[0], _blobs_to_array(batch["keys"], acc[0].dtype)])
    counts = np.concatenate([acc[1], _blobs_to_array(batch["counts"], np.uint32)])
    sort_idx = np.argsort(keys, kind="stable")
    keys = keys[sort_idx]
    offsets = run_offsets(keys)
    return keys[offsets[:-1]], row_sums(counts[sort_idx], offsets)


def _blobs_to_array(blobs: pa.Array, dtype: type | np.dtype) -> np.ndarray:
    return to_byte_buffer(blobs)[0].view(dtype)


def _score_with_sharded_lookup(
    texts: DataFrame, model: LanguageModel, scorer: _Scorer
) -> DataFrame:
    """Bundle the texts, look up each bundle's distinct n-grams in their shards, and score it from the responses.

    A bundle is one row of compressed texts, which is shuffled once, to be cogrouped with its responses. A
    frequent n-gram is requested only once per bundle, so the load is roughly even across shards.
    """

    def build_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, text_slice in iter_text_slices(batch["text"], BUNDLE_BYTES):
                yield pa.record_batch(
                    {
                        "content": [
                            _serialize_bundle(batch["doc_id"][row_slice], text_slice)
                        ]
                    }
                )

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle_id, content in zip(batch["bundle"], batch["content"]):
                yield _build_lookup_requests(
                    bundle_id,
                    _NGrams.of(
                        _deserialize_bundle(content)["text"], scorer.smoothing.order
                    ),
                    scorer.n_shards,
                )

    def serve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = _ShardStore.of([], scorer.n_shards)
        for batch in batches:
            is_request = np.asarray(batch["bundle"].is_valid())
            for start, stop in pairwise(run_offsets(is_request)):
                if is_request[start]:
                    yield _process_lookup_requests(batch[start:stop], store)
                else:
                    store = _ShardStore.of(
                        batch[stop - 1 : stop].to_pylist(), scorer.n_shards
                    )

    def score_bundle(bundles: pa.Table, responses: pa.Table) -> pa.Table:
        responses, field_dtypes = responses.sort_by("shard"), zip(
            _LookupResult._fields, (np.int64, np.uint8, np.uint8)
        )
        result = _LookupResult(
            *(
                _blobs_to_array(responses[name].combine_chunks(), dtype)
                for name, dtype in field_dtypes
            )
        )
        return pa.table(
            scorer.score(
                *_deserialize_bundle(bundles["content"][0]).columns, lambda *_: result
            )
        )

    bundles_with_ids = texts.mapInArrow(build_bundles, "content binary").withColumn(
        "bundle", F.monotonically_increasing_id()
    )
    bundles = materialize(bundles_with_ids, "bundles")
    responses = (
        model.shards.unionByName(
            bundles.mapInArrow(generate_requests, _LOOKUP_REQUEST_COLUMNS),
            allowMissingColumns=True,
        )
        .repartition("shard")
        .sortWithinPartitions("shard", F.asc_nulls_first("bundle"))
        .mapInArrow(serve_requests, _LOOKUP_RESPONSE_COLUMNS)
    )
    return (
        bundles.groupBy("bundle")
        .cogroup(responses.groupBy("bundle"))
        .applyInArrow(score_bundle, SCORE_COLUMNS)
    )


def _serialize_bundle(doc_ids: pa.Array, texts: pa.Array) -> bytes:
    batch = pa.record_batch({"doc_id": doc_ids, "text": texts})
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(
        compression=pa.Codec("zstd", BUNDLE_COMPRESSION_LEVEL)
    )
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_bundle(content: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(content.as_py()).read_next_batch()


def _build_lookup_requests(
    bundle_id: pa.Scalar, ngrams: _NGrams, n_shards: int
) -> pa.RecordBatch:
    """Build one request row for each shard that the n-grams map to, holding its sorted, distinct keys."""

    def sorted_unique(values: np.ndarray) -> np.ndarray:
        sorted_values = np.sort(values, axis=None)
        return sorted_values[run_offsets(sorted_values)[:-1]]

    def pack_by_shard(values: np.ndarray, shard_ids: np.ndarray) -> pa.Array:
        return binary_rows(
            values, np.append(np.searchsorted(shard_ids, shards), len(values))
        )

    tokens = sorted_unique(ngrams.keys[0])
    ngram_keys = sorted_unique(hashes_to_filter_keys(ngrams.keys[1:], n_shards))
    token_shards = hashes_to_shards(tokens, n_shards)
    ngram_shards = filter_keys_to_shards(ngram_keys)
    shards = sorted_unique(np.concatenate([token_shards, ngram_shards]))
    return pa.record_batch(
        {
            "shard": shards,
            "bundle": pa.repeat(bundle_id, len(shards)),
            "asked_tokens": pack_by_shard(tokens, token_shards),
            "asked_grams": pack_by_shard(ngram_keys.astype(np.uint32), ngram_shards),
        }
    )


def _process_lookup_requests(
    requests: pa.RecordBatch, store: _ShardStore
) -> pa.RecordBatch:
    """Serve the requests of multiple bundles with a single batched lookup."""
    (tokens, token_bounds), (ngrams, ngram_bounds) = (
        to_byte_buffer(requests[f"asked_{suffix}"]) for suffix in ("tokens", "grams")
    )
    token_offsets = token_bounds // 8
    ngram_offsets = ngram_bounds // 4
    shards = np.repeat(requests["shard"].to_numpy(), np.diff(ngram_offsets))
    result = store.look_up(
        tokens.view(np.uint64),
        fingerprints_to_filter_keys(shards, ngrams.view(np.uint32)),
    )
    blobs = map(binary_rows, result, (token_offsets, token_offsets, ngram_offsets))
    return pa.record_batch(
        [requests["shard"], requests["bundle"], *blobs],
        ["shard", "bundle", *result._fields],
    )
