"""Jobs that run the corpus operators on the source tables ``documents``, ``labels`` and ``embeddings``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronomart.llm import bit_sliced
from chronomart.llm.classifier import (
    TrainingConfig,
    classify,
    load_classifier,
    save_classifier,
    train_classifier,
)
from chronomart.llm.language_model import (
    load_language_model,
    save_language_model,
    score_documents,
    train_language_model,
)
from chronomart.llm.licence_texts import NOTICES
from chronomart.llm.licences import read_templates, scan_licences
from chronomart.llm.line_dedup import SINGLE_LINE, MinRunLength, remove_repeated_runs
from chronomart.llm.mixing import MixConfig, plan_mix, count_sampled_words
from chronomart.llm.packing import SEQUENCE_TOKENS, chunk_documents, pack_pieces
from chronomart.llm.quality_rules import default_vocabularies, evaluate_quality
from chronomart.llm.simhash import (
    MAX_DISTANCE,
    SHINGLE_WORDS,
    find_near_duplicate_groups,
)
from chronomart.llm.vocabularies import (
    Vocabulary,
    open_vocabulary,
    resolve_vocabulary_path,
)

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
TRAINING_VOCABULARY = "byte_bpe_50k.json"
END_ID = 1


def read_table(
    spark: SparkSession, source_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Assign ``weights`` round-robin to the distinct sources, ordered by name with nulls last."""
    weight_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(weights)
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.lit(list(weights))[weight_index])
    )


def load_training_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary used for sequence packing, with its library's default settings."""
    return open_vocabulary(
        resolve_vocabulary_path(TRAINING_VOCABULARY, tokenizer_dir),
        specials_as_text=False,
    )


def near_duplicates(
    spark: SparkSession,
    source_dir: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, source_dir), shingle_words, max_distance
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def top_inner_products(
    spark: SparkSession,
    source_dir: str,
    k: int = 20,
    query_every: int = 20,
    scale: float = 64.0,
) -> DataFrame:
    """Find the top ``k`` embeddings by inner product for each one whose id is a multiple of ``query_every``."""
    vectors = bit_sliced.quantise(read_table(spark, source_dir, "embeddings"), scale)
    return bit_sliced.top_k(
        bit_sliced.build_index(vectors),
        vectors.filter(F.col("vec_id") % query_every == 0),
        k,
    )


def language_model_scores(
    spark: SparkSession,
    source_dir: str,
    folds: int = 7,
    held_out_fold: int = 2,
    load_model: str | None = None,
    save_model: str | None = None,
) -> DataFrame:
    """Score every document with an n-gram model trained on all but the held-out fold.

    ``save_model`` is a new directory to save the model to. ``load_model`` is the directory of a saved
    model to use instead of training.
    """
    docs = read_table(spark, source_dir)
    held_out = _in_fold(folds, held_out_fold)
    model = (
        load_language_model(spark, load_model)
        if load_model
        else train_language_model(docs.filter(~held_out))
    )
    if save_model:
        save_language_model(model, save_model)
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def source_mix(
    spark: SparkSession,
    source_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    total_share: float = MixConfig.total_share,
    max_epochs: float = MixConfig.max_epochs,
) -> DataFrame:
    """Mix the sources by weight and report the number of words sampled from each document."""
    docs = read_table(spark, source_dir)
    return count_sampled_words(
        plan_mix(
            docs,
            assign_cyclic_weights(docs, weights),
            MixConfig(total_share, max_epochs),
        )
    )


def texts_without_repeated_runs(
    spark: SparkSession,
    source_dir: str,
    min_lines: int = SINGLE_LINE.lines,
    min_words: int = SINGLE_LINE.words,
) -> DataFrame:
    """Remove lines that occur earlier in the corpus, and return each text with its removed line numbers.

    Duplicate runs with fewer than ``min_lines`` lines and fewer than ``min_words`` words are kept.
    """
    deduplicated = remove_repeated_runs(
        read_table(spark, source_dir), MinRunLength(min_lines, min_words)
    )
    return deduplicated.select(
        "doc_id",
        "text",
        F.size("removed_lines").alias("n_removed_lines"),
        "removed_lines",
    )


def quality_scores(
    spark: SparkSession,
    source_dir: str,
    threshold: float = 0.7,
    folds: int = 4,
    held_out_fold: int = 2,
    max_examples: int = TrainingConfig.max_examples,
    load_model: str | None = None,
    save_model: str | None = None,
) -> DataFrame:
    """Score document quality with a classifier trained on up to ``max_examples`` labels outside the held-out fold.

    ``save_model`` is a new directory to save the model to. ``load_model`` is the directory of a saved
    model to use instead of training, in which case no labels are read.
    """
    docs = read_table(spark, source_dir)
    held_out = _in_fold(folds, held_out_fold)
    if load_model:
        model = load_classifier(spark, load_model)
    else:
        labels = read_table(spark, source_dir, "labels").select(
            "doc_id", F.col("quality").alias("label")
        )
        model = train_classifier(
            docs, labels.filter(~held_out), 2, TrainingConfig(max_examples=max_examples)
        )
    if save_model:
        save_classifier(spark, model, save_model)
    score = F.col("probabilities")[1]
    return classify(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
    )


def packed_pieces(
    spark: SparkSession,
    source_dir: str,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences, and return each piece's placement and token id checksum."""
    pieces = chunk_documents(
        read_table(spark, source_dir),
        load_training_vocabulary(tokenizer_dir),
        END_ID,
        capacity,
    )
    with_checksums = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(with_checksums, capacity)


def quality_verdicts(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's quality measures, whether it passes the rules, and any rejection reasons."""
    return evaluate_quality(
        read_table(spark, source_dir), default_vocabularies(tokenizer_dir)
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("reasons", "script", "chars_per_token", "fallback_share", "token_entropy"),
    )


def licence_labels(
    spark: SparkSession,
    source_dir: str,
    min_coverage: float = 0.85,
    templates_dir: str | None = None,
) -> DataFrame:
    """Label each document with the licence phrases it contains and the notices that meet ``min_coverage``.

    ``score`` is the document's highest coverage of any phrase or notice. Files in ``templates_dir``,
    such as full licence texts, are matched in addition to the built-in notices.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    matched_notices = F.filter(
        "notices", lambda notice: notice["coverage"] >= min_coverage
    )
    notices = [
        *NOTICES,
        *(read_templates(spark, templates_dir) if templates_dir else ()),
    ]
    return scan_licences(read_table(spark, source_dir), notices).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        format_labels(F.col("phrases.label")).alias("base_labels"),
        format_labels(F.concat("phrases.label", matched_notices["label"])).alias(
            "labels"
        ),
        F.greatest(
            (F.size("phrases") > 0).cast("double"), F.array_max("notices.coverage")
        ).alias("score"),
    )


def _in_fold(folds: int, fold: int) -> Column:
    """Return whether a row belongs to ``fold``. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
