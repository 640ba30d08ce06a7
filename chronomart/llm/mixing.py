"""Mix sources to target weights by sampling fixed-length blocks of words. Implemented in Spark SQL.

Each source's documents are concatenated and split into blocks. The slots of every output shard are
randomly allocated to sources, each source's slots are mapped to a pseudorandom permutation of its block
indexes, and blocks are joined to slots on that index. All randomness is hash-based, so reruns and task
retries are deterministic. Planning uses only word counts; texts are shuffled once, when the plan is applied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.llm.expressions import elements_between, bind_once, integer_divide
from chronomart.llm.frames import (
    document_key,
    hash_range_bucket,
    join_results,
    unused_column_name,
    add_cumulative_offsets,
)
from chronomart.llm.words import WHITESPACE_PATTERN, WORD_PATTERN, word_count
from chronomart.operators.skew import lookup_join, shuffle_partitions
from chronomart.scratch import materialize

SHUFFLE_STEPS = 32
TICKETS_PER_ROW = 4096


@dataclass(frozen=True)
class MixConfig:
    """Sampling budget, block size and shard size for a mix.

    Attributes:
        total_share: Size of the mix, as a multiple of the corpus word count.
        max_epochs: Maximum a source may contribute, as a multiple of its own size.
        block_words: Number of words per block.
        shard_blocks: Number of slots per output shard.
    """

    total_share: float = 1.5
    max_epochs: float = 2.0
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix. ``origin`` wraps the source in a struct to make it a null-safe join key.

    Attributes:
        targets: One row per ``origin``, with its ``source_size`` and ``target`` in words.
        documents: One row per input row: ``document`` key, ``origin``, ``size`` and ``position`` in its source.
        spans: One row per slot and document in that slot's block: ``shard``, ``slot``, ``epoch``, the
            document's columns, and the ``first_word`` and ``n_words`` of the sampled span.
    """

    targets: DataFrame
    documents: DataFrame
    spans: DataFrame


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``docs`` according to ``weights``, which has ``source`` and ``weight`` columns.

    The word budget is allocated by weight. Each source is capped at ``max_epochs``, and the excess is
    redistributed to the others. Each contributes exactly its target, rounded down to a whole word, and
    its blocks are sampled without replacement within an epoch. Null is treated as a regular source.
    Sources without a positive weight, and texts that are null or have no words, are never sampled.
    Duplicate rows are counted separately.
    """
    doc_sizes = docs.select(
        document_key("source"),
        _source_join_key(),
        word_count(F.col("text")).alias("size"),
    )
    doc_sizes = materialize(doc_sizes, "mix-sizes")
    targets = materialize(
        _assign_ticket_ranges(
            _compute_source_targets(doc_sizes, weights, config), config
        ),
        "mix-targets",
    )
    sort_key = F.xxhash64("document", F.lit(config.seed))
    with_offsets = add_cumulative_offsets(
        doc_sizes,
        "origin",
        hash_range_bucket(docs.sparkSession, sort_key),
        [sort_key, "document"],
        F.col("size"),
    )
    documents = materialize(with_offsets, "mix-documents")

    position = F.col("position")
    size = F.col("size")
    block_words = config.block_words
    block_indexes = F.sequence(
        integer_divide(position, block_words),
        integer_divide(position + size - 1, block_words),
    )
    blocks = documents.filter(size > 0).withColumn("block", F.explode(block_indexes))
    start = F.greatest(position, F.col("block") * block_words)
    stop = F.least(position + size, F.col("block") * block_words + F.col("room"))
    spans = (
        blocks.join(
            _choose_blocks(_assign_slots(targets, config), config), ["origin", "block"]
        )
        .withColumns({"first_word": start - position, "n_words": stop - start})
        .filter(F.col("n_words") > 0)
        .drop("room")
    )
    return MixPlan(targets.select("origin", "source_size", "target"), documents, spans)


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return each input row's ``doc_id``, ``size``, source size and target, and sampled word count (``taken``)."""
    row_keys = ["origin", "position", "document"]
    sampled_counts = plan.spans.groupBy(*row_keys).agg(F.sum("n_words").alias("taken"))
    with_targets = lookup_join(
        plan.documents, plan.targets, ["origin"], ["position", "document"]
    )
    with_counts = with_targets.join(sampled_counts, row_keys, "left").fillna(0, "taken")
    return with_counts.select(
        "document.doc_id", "size", "source_size", "target", "taken", "origin.source"
    )


def build_mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the mix as rows of ``docs``, with one row per document and epoch in which it is sampled.

    Fully sampled texts are unchanged. Partially sampled texts contain only their sampled words.
    """
    spans = F.sort_array(F.collect_list(F.struct("first_word", "n_words")))
    partial_spans = F.when(F.sum("n_words") < F.col("size"), spans)
    doc_epochs = plan.spans.groupBy("document", "position", "size", "epoch").agg(
        partial_spans.alias("stretches")
    )
    spans_col = unused_column_name(docs)
    text = F.col("text")
    doc_spans = doc_epochs.select("document", F.col("stretches").alias(spans_col))
    joined = join_results(docs, doc_spans, "inner", document_key("source"), once=True)
    sampled_text = F.when(F.col(spans_col).isNull(), text).otherwise(
        F.concat_ws("", _extract_word_spans(text, F.col(spans_col)))
    )
    return joined.withColumn("text", sampled_text).drop(spans_col)


def build_mixed_blocks(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the mix with one row per block: its ``shard``, ``slot``, ``source`` and ``texts``."""
    span = F.struct("shard", "slot", "position", "first_word", "n_words")
    doc_spans = plan.spans.groupBy("document", "position").agg(
        F.collect_list(span).alias("stretches")
    )
    texts = docs.select("doc_id", "text", "source")
    joined = join_results(
        texts,
        doc_spans.select("document", "stretches"),
        "inner",
        document_key("source"),
        once=True,
    )
    parts = F.arrays_zip(
        "stretches",
        _extract_word_spans(F.col("text"), F.col("stretches")).alias("part"),
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("stretches.position", "part")))
    exploded = joined.select("source", F.inline(parts))
    return exploded.groupBy("stretches.shard", "stretches.slot", "source").agg(
        sorted_parts["part"].alias("texts")
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. size - 1`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table or sort.
    """

    def swap_or_not(current: Column, step: Column) -> Column:
        partner = F.pmod(F.shiftrightunsigned(F.xxhash64(key, step), 1) - current, size)
        return F.when(
            F.xxhash64(key, step, F.greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return F.aggregate(
        F.lit(list(range(SHUFFLE_STEPS))), index.cast("long"), swap_or_not
    )


def _source_join_key() -> Column:
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the word budget by water-filling. The unpartitioned windows cover only one row per source."""
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
    )
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(config.max_epochs)
    # Sources hit their caps in this order. If all earlier ones are capped, the rest get `level` words per unit of weight.
    cap_window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "origin")
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_caps = (
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    following_weight = F.sum(weight).over(full_window) - F.sum(weight).over(
        cap_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    remaining_budget = (
        F.sum("source_size").over(full_window) * float(config.total_share)
        - preceding_caps
    )
    with_level = sources.withColumn(
        "level",
        F.when(weight > 0, F.try_divide(remaining_budget, following_weight + weight)),
    )
    allocation = weight * F.coalesce(F.max("level").over(full_window), F.lit(0.0))
    return with_level.select(
        "origin", "source_size", F.least(cap, allocation).alias("target")
    )


def _assign_ticket_ranges(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Assign each source a contiguous range of tickets (global indexes), one per block it contributes."""
    size = F.greatest("source_size", F.lit(1))
    quota = F.floor("target")
    n_tickets = integer_divide(quota, size) * _block_count(size, config) + _block_count(
        quota % size, config
    )
    source_window = Window.orderBy("origin")
    full_window = source_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return targets.withColumn("tickets", n_tickets).withColumns(
        {
            "first_ticket": F.sum("tickets").over(source_window) - F.col("tickets"),
            "all_tickets": F.sum("tickets").over(full_window),
        }
    )


def _block_count(n_words: Column, config: MixConfig) -> Column:
    return integer_divide(n_words + config.block_words - 1, config.block_words)


def _assign_slots(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Permute all tickets into output slots, and store each slot's rank within its source in ``position``.

    A shard's per-source counts are therefore multinomial, conditioned on the totals meeting the targets.
    """
    last_ticket = F.col("tickets") - 1
    batch_starts = F.sequence(F.lit(0), last_ticket, F.lit(TICKETS_PER_ROW))
    tickets = (
        targets.filter(F.col("tickets") > 0)
        .withColumn("batch", F.explode(batch_starts))
        .repartition(shuffle_partitions(targets.sparkSession), "origin", "batch")
        .withColumn(
            "ticket",
            F.explode(
                F.sequence(
                    "batch", F.least(F.col("batch") + TICKETS_PER_ROW - 1, last_ticket)
                )
            ),
        )
    )
    slot = permute_index(
        F.col("first_ticket") + F.col("ticket"),
        F.col("all_tickets"),
        F.lit(config.seed),
    )
    slots = materialize(
        tickets.select("origin", "source_size", "target", slot.alias("slot")),
        "mix-slots",
    )
    sharded = slots.withColumn(
        "shard", integer_divide(F.col("slot"), config.shard_blocks)
    )
    return add_cumulative_offsets(sharded, "origin", F.col("shard"), ["slot"], F.lit(1))


def _choose_blocks(slots: DataFrame, config: MixConfig) -> DataFrame:
    """Map each slot to a block of its source. A trailing partial block always comes last in its epoch."""
    size = F.col("source_size")
    block_words = config.block_words
    n_blocks = _block_count(size, config)
    n_full_blocks = integer_divide(size, block_words)
    epoch = integer_divide(F.col("position"), n_blocks)
    index_in_epoch = F.col("position") % n_blocks
    permuted_index = bind_once(
        F.xxhash64("origin", epoch, F.lit(config.seed)),
        lambda key: permute_index(index_in_epoch, n_full_blocks, key),
    )
    return slots.select(
        "origin",
        "shard",
        "slot",
        epoch.alias("epoch"),
        F.when(index_in_epoch < n_full_blocks, permuted_index)
        .otherwise(index_in_epoch)
        .alias("block"),
        F.least(
            F.lit(block_words),
            F.floor("target") - epoch * size - index_in_epoch * block_words,
        ).alias("room"),
    )


def _extract_word_spans(text: Column, spans: Column) -> Column:
    """Extract the text of each word span, preserving the whitespace after each word."""

    def extract_span(words: Column, span: Column) -> Column:
        start = span["first_word"]
        return F.concat_ws(
            "", elements_between(words, start, start + span["n_words"] - 1)
        )

    word_array = F.regexp_extract_all(
        text, F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    return bind_once(
        word_array,
        lambda words: F.transform(spans, lambda span: extract_span(words, span)),
    )
