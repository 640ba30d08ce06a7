"""Tests for the jobs and the pipeline on sample data, edge-case tables and empty tables."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from chronomart.discovery import get_equivalent_sql, discover_jobs
from chronomart.llm import queries
from chronomart.llm.vocabularies import resolve_vocabulary_path
from chronomart.scratch import materialize
from tests.building import arrow_table
from tests.comparison import assert_same_table, collect_sorted_rows
from tests.llm.brute_force import compute_base_metrics, find_phrase_positions, simhash
from tests.llm.texts import DOCUMENT_COLUMNS, EDGE_CASE_TEXTS, generate_text, words_of

JOBS = discover_jobs([queries])
ALL_JOBS = {"pipeline": corpus_pipeline.run, **JOBS}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """document row fingerprint score n_words kept reasons script size origin position stretches label rows
    removed_lines phrases probabilities ids start length count first at _shard _stripe ____ a.b""".split()


def write_tables(directory, texts: list[str | None]) -> str:
    """Write input tables with a duplicate last row and a first row whose ID and most other columns are null."""
    doc_ids = [None, *range(1, len(texts)), len(texts) - 1] if texts else []
    docs = [
        (
            (doc_id, texts[doc_id], "xx", f"s{doc_id % 3}")
            if doc_id
            else (None, texts[0], None, None)
        )
        for doc_id in doc_ids
    ]
    tables = {
        "documents": arrow_table(DOCUMENT_COLUMNS, docs),
        "labels": arrow_table(
            "doc_id bigint, quality int",
            [(doc_id, doc_id and doc_id % 2) for doc_id in doc_ids],
        ),
        "embeddings": arrow_table(
            "vec_id bigint, embedding array<float>",
            [(doc_id, [doc_id, 1.0]) for doc_id in doc_ids],
        ),
    }
    for name, table in tables.items():
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array(["clash"] * len(table), pa.string())
            )
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def run_all(jobs, spark, source_dir: str):
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda job=job: job(spark, source_dir).toArrow())
            for name, job in jobs.items()
        }


@pytest.fixture(scope="module")
def awkward_runs(shuffling_spark, tmp_path_factory):
    rng = Random(17)
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 50_000,
        generate_text(rng, 400_000),
        *(generate_text(rng, 100) for _ in range(30)),
    ]
    yield from run_all(
        ALL_JOBS,
        shuffling_spark,
        write_tables(tmp_path_factory.mktemp("awkward"), texts),
    )


@pytest.fixture(scope="module")
def empty_runs(spark, tmp_path_factory):
    yield from run_all(
        ALL_JOBS, spark, write_tables(tmp_path_factory.mktemp("empty"), [])
    )


@pytest.fixture(scope="module")
def sample_runs(spark, data_dir):
    yield from run_all(JOBS, spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="module")
def sample(data_dir) -> dict[int, dict]:
    docs, labels = (
        pq.read_table(data_dir / "sf0.01" / f"{name}.parquet")
        for name in ("documents", "labels")
    )
    return {doc["doc_id"]: doc for doc in docs.join(labels, "doc_id").to_pylist()}


@pytest.fixture
def results(sample_runs, sample):
    """Return a function that gets a job's output on the sample data, joined with document columns and labels."""
    return lambda name: [
        sample[row["doc_id"]] | row for row in sample_runs[name].result().to_pylist()
    ]


@pytest.mark.parametrize("name", ALL_JOBS)
def test_preserves_rows_with_nulls_duplicates_long_texts_and_conflicting_columns(
    awkward_runs, name
):
    n_rows = awkward_runs[name].result().num_rows
    assert (
        n_rows > 0
        if name in ("pipeline", "packed_pieces", "top_inner_products")
        else n_rows == len(EDGE_CASE_TEXTS) + 33
    )


@pytest.mark.parametrize("name", ALL_JOBS)
def test_empty_input_returns_no_rows_with_same_column_types(
    empty_runs, awkward_runs, name
):
    result = empty_runs[name].result()
    assert result.num_rows == 0
    assert result.schema.types == awkward_runs[name].result().schema.types


def test_exact_duplicates_share_component_id(results):
    rows = results("near_duplicates")
    assert all(
        row["fingerprint"] == f"{simhash(row['text']):016x}" for row in rows[:50]
    )
    assert len({(row["text"], row["component_id"]) for row in rows}) == len(
        {row["text"] for row in rows}
    )


def test_top_inner_products_matches_equivalent_sql(sample_runs, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(data_dir / "sf0.01" / "embeddings.parquet")
        ).create_view("embeddings")
        expected = connection.sql(
            get_equivalent_sql(queries.top_inner_products)
        ).to_arrow_table()
    assert_same_table(sample_runs["top_inner_products"].result(), expected)


def test_language_model_trains_on_all_but_held_out_fold(results):
    rows = results("language_model_scores")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 7 == 2) for row in rows
    )
    train_rows = [row for row in rows if not row["held_out"]]
    assert {row["train_tokens"] for row in rows} == {
        sum(len(words_of(row["text"])) + 1 for row in train_rows)
    }
    assert all(row["n_known"] == row["n_tokens"] for row in train_rows)
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


@pytest.mark.parametrize("name", ["language_model_scores", "quality_scores"])
def test_saved_model_reproduces_scores_on_corpus_subset(
    spark, data_dir, tmp_path, name
):
    original_scores = collect_sorted_rows(
        JOBS[name](spark, str(data_dir / "sf0.001"), save_model=str(tmp_path / "model"))
    )
    pq.write_table(
        pq.read_table(data_dir / "sf0.001" / "documents.parquet")[:20],
        tmp_path / "documents.parquet",
    )
    reloaded_scores = collect_sorted_rows(
        JOBS[name](spark, str(tmp_path), load_model=str(tmp_path / "model"))
    )
    assert len(reloaded_scores) == 20 and set(reloaded_scores) < set(original_scores)


def test_source_mix_upsamples_word_count_by_50_percent(results):
    rows = results("source_mix")
    assert sum(row["taken"] for row in rows) == pytest.approx(
        1.5 * sum(row["size"] for row in rows), abs=25
    )
    assert all(
        row["taken"] <= 2 * row["size"] == 2 * len(words_of(row["text"]))
        for row in rows
    )


def test_long_lines_are_unique_after_dedup(results):
    line_counts = Counter(
        line
        for row in results("texts_without_repeated_runs")
        for line in row["text"].split("\n")
    )
    assert {
        count for line, count in line_counts.items() if len(words_of(line)) >= 50
    } == {1}


def test_job_and_pipeline_deduplicate_short_lines(spark, tmp_path):
    texts = [
        "Home\none\nShare this\nPrint",
        "Home\ntwo\nShare this\nPrint",
        "three\nHome\nthree",
        "Print",
    ]
    docs = arrow_table("doc_id bigint, text string", list(enumerate(texts)))
    pq.write_table(docs, tmp_path / "documents.parquet")
    source_dir = str(tmp_path)
    expected = [(0, texts[0]), (1, "two"), (2, "three"), (3, "")]
    assert (
        collect_sorted_rows(
            queries.texts_without_repeated_runs(spark, source_dir).select(
                "doc_id", "text"
            )
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            corpus_pipeline.line_dedup(
                spark, queries.read_table(spark, source_dir), source_dir
            )
        )
        == expected[:3]
    )


def test_classifier_is_accurate_on_held_out_labels(results):
    rows = [row for row in results("quality_scores") if row["held_out"]]
    for label in (0, 1):
        assert (
            np.mean(
                [row["predicted"] == label for row in rows if row["quality"] == label]
            )
            > 0.9
        )


def test_packed_pieces_have_correct_checksums_and_minimal_padding(results):
    rows = results("packed_pieces")
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    for row in rows[:100]:
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        assert (row["doc_tokens"], row["ids_crc32"]) == (
            len(ids),
            zlib.crc32(ids[row["start"] :][: row["length"]]),
        )
    assert sum(row["length"] for row in rows) > 0.98 * 2048 * len(
        {row["sequence_id"] for row in rows}
    )


def test_quality_rules_agree_with_labels(results):
    rows = results("quality_verdicts")
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert all(
        tuple(map(row.get, metric_columns)) == compute_base_metrics(row["text"])
        for row in rows
    )
    assert (
        np.mean(
            [
                row["kept"]
                for row in rows
                if row["quality"] == 1 and not row["base_failed"]
            ]
        )
        > 0.99
    )
    assert np.mean([row["kept"] for row in rows if row["quality"] == 0]) < 0.05


def test_licence_labels_are_superset_of_phrase_labels(results):
    for row in results("licence_labels"):
        matches = find_phrase_positions(row["text"])
        assert (row["n_base"], row["first_word"]) == (
            len(matches),
            min((position for _, position in matches), default=None),
        )
        assert row["base_labels"] == ",".join(sorted({label for label, _ in matches}))
        assert {label for label, _ in matches} <= set(row["labels"].split(","))
        assert ("mit" in row["labels"]) == ("mit license" in row["text"].lower())
        assert (row["score"] >= 0.85) == bool(row["labels"])


def test_each_pipeline_stage_takes_effect(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    outputs = [queries.read_table(spark, source_dir)]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], source_dir), name))
    *text_dfs, packed_df = outputs
    assert all(docs.dtypes == text_dfs[0].dtypes for docs in text_dfs)
    assert all(
        docs.where(F.length("text") != F.col("n_chars")).isEmpty()
        for docs in text_dfs[2:]
    )
    n_raw, n_filtered, n_line_deduped, n_doc_deduped, n_mixed = (
        sum(len(words_of(row.text)) for row in docs.collect()) for docs in text_dfs
    )
    assert n_raw > n_filtered > n_line_deduped >= n_doc_deduped > n_raw / 2
    assert n_mixed == pytest.approx(1.5 * n_doc_deduped, abs=25)
    assert packed_df.where("start = 0").count() == text_dfs[-1].count()


@pytest.mark.parametrize("name", ["source_mix", "texts_without_repeated_runs"])
def test_mixing_and_line_dedup_avoid_python_udfs_and_non_equi_joins(
    spark, data_dir, capsys, name
):
    JOBS[name](spark, str(data_dir / "sf0.001")).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
