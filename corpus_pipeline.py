"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Every stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but the
last preserve their input columns, updating ``n_chars`` whenever the text changes. Null and empty
texts fail the quality rules; each operator documents its own edge-case handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.llm.line_dedup import SINGLE_LINE, drop_repeated_runs
from chronomart.llm.mixing import build_mixed_documents, plan_mix
from chronomart.llm.packing import chunk_documents, pack_pieces
from chronomart.llm.quality_rules import default_vocabularies, drop_low_quality
from chronomart.llm.queries import (
    END_ID,
    assign_cyclic_weights,
    load_training_vocabulary,
)
from chronomart.llm.simhash import drop_near_duplicates
from chronomart.llm.stages import run_stages

# Every token ID in the training vocabulary fits in two bytes.
ID_BYTES = 2


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or tokenise atypically for their language."""
    return drop_low_quality(docs, default_vocabularies())


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no words."""
    return _refresh_char_counts(drop_repeated_runs(docs, SINGLE_LINE))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source up to its target. Upsampled documents appear as repeated rows with the same ID."""
    return _refresh_char_counts(
        build_mixed_documents(docs, plan_mix(docs, assign_cyclic_weights(docs)))
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document and pack its chunks, with their token ``ids``, into sequences."""
    return pack_pieces(
        chunk_documents(docs, load_training_vocabulary(), END_ID, id_bytes=ID_BYTES)
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each stage's output as Parquet.

    Outputs go to the shared directory, or to ``work_dir``, where a later run reuses completed stages.
    """
    return run_stages(spark, sf_dir, STAGES, work_dir)


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
