from __future__ import annotations

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from chronomart.llm.mixing import (
    MixConfig,
    build_mixed_blocks,
    build_mixed_documents,
    permute_index,
    plan_mix,
    count_sampled_words,
)
from tests.comparison import collect_sorted_rows
from tests.llm.texts import words_of

WEIGHTS = {
    "large": 1.0,
    "small": 5.0,
    "middle": 2.0,
    None: 1.0,
    "wordless": 3.0,
    "unwanted": 0.0,
    "absent": 4.0,
}
RECIPE = MixConfig(total_share=1.2, block_words=16, shard_blocks=20)


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    """Return documents in which every word is unique and has the form ``doc_id:position``."""
    rng = Random(6)
    sources = (
        ["large"] * 60
        + ["small"] * 3
        + ["middle"] * 25
        + [None] * 12
        + ["unwanted", "unlisted"]
    )
    texts = [
        " ".join(f"{doc_id}:{position}" for position in range(rng.randrange(60)))
        for doc_id in range(len(sources))
    ]
    records = [
        {"doc_id": doc_id, "text": text, "source": source}
        for doc_id, (text, source) in enumerate(zip(texts, sources))
    ]
    return [*records, {"doc_id": -1, "text": None, "source": "wordless"}]


@pytest.fixture(scope="module")
def plan(documents, frame, shuffling_spark):
    weights_df = frame(
        "source string, weight double", list(WEIGHTS.items()), shuffling_spark
    )
    return lambda docs, config=RECIPE: plan_mix(docs, weights_df, config)


@pytest.fixture(scope="module")
def mix(plan, documents, rows):
    return plan(documents(rows))


def compute_redistributed_targets(sizes: Counter) -> dict:
    budget, targets = RECIPE.total_share * sizes.total(), dict.fromkeys(sizes, 0.0)
    uncapped = {source for source in sizes if WEIGHTS.get(source)}
    while True:
        shares = {
            source: budget * WEIGHTS[source] / sum(map(WEIGHTS.get, uncapped))
            for source in uncapped
        }
        capped = {
            source: 2.0 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | shares
        budget, targets, uncapped = (
            budget - sum(capped.values()),
            targets | capped,
            uncapped - capped.keys(),
        )


def test_each_source_meets_its_target_word_count(mix, rows):
    sizes = Counter()
    sampled_counts = Counter()
    report = count_sampled_words(mix).collect()
    for row in rows:
        sizes[row["source"]] += len(words_of(row["text"]))
    targets = compute_redistributed_targets(sizes)
    assert len(report) == len(rows)
    for row in report:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        epochs = row.target / max(row.source_size, 1)
        assert (
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
        )
        sampled_counts[row.source] += row.taken
    assert all(0 <= targets[source] - sampled_counts[source] < 1 for source in sizes)


def test_blocks_and_documents_match_reported_word_counts(mix, documents, rows):
    blocks = build_mixed_blocks(documents(rows), mix).collect()
    block_word_counts = Counter(
        word for block in blocks for text in block.texts for word in words_of(text)
    )
    mixed_df = build_mixed_documents(documents(rows), mix)
    assert mixed_df.columns == documents(rows).columns
    assert (
        Counter(word for row in mixed_df.collect() for word in words_of(row.text))
        == block_word_counts
    )
    words_per_doc = Counter(
        int(word.partition(":")[0]) for word in block_word_counts.elements()
    )
    assert words_per_doc == Counter(
        dict(collect_sorted_rows(count_sampled_words(mix).select("doc_id", "taken")))
    )

    assert sorted((block.shard, block.slot) for block in blocks) == [
        (slot // 20, slot) for slot in range(len(blocks))
    ]
    partial_block_counts = Counter(
        block.source
        for block in blocks
        if sum(len(words_of(text)) for text in block.texts) != 16
    )
    assert max(partial_block_counts.values()) <= 2
    assert len({block.source for block in blocks if block.shard == 0}) > 1


def test_mix_depends_on_seed_but_not_partitioning(mix, plan, documents, rows):
    baseline = collect_sorted_rows(count_sampled_words(mix))
    assert (
        collect_sorted_rows(
            count_sampled_words(plan(documents(rows[::-1]).repartition(5)))
        )
        == baseline
    )
    assert (
        collect_sorted_rows(
            count_sampled_words(
                plan(documents(rows), MixConfig(1.2, block_words=16, seed=1))
            )
        )
        != baseline
    )


def test_duplicate_rows_are_counted_separately(plan, documents):
    docs = documents([{"doc_id": None, "text": " a b\n", "source": "small"}] * 3)
    assert (
        collect_sorted_rows(
            build_mixed_documents(docs, plan(docs, MixConfig(total_share=9))).select(
                "text"
            )
        )
        == [(" a b\n",)] * 6
    )


def test_permute_index_is_a_permutation_for_any_size(spark):
    indices_df = spark.range(1, 40).select(
        F.col("id").alias("size"), F.explode(F.sequence(F.lit(0), F.col("id") - 1))
    )
    permuted_df = indices_df.select(
        "size",
        permute_index(F.col("col"), F.col("size"), F.lit(7)).alias("place"),
        "col",
    )
    assert collect_sorted_rows(permuted_df.drop("col")) == collect_sorted_rows(
        indices_df
    )
    assert permuted_df.filter("place = col").count() < 80
