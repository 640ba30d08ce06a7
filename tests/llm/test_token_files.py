from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from chronomart.cli import main
from chronomart.discovery import discover_jobs
from chronomart.llm import token_files
from chronomart.llm.token_files import count_tokens, write_token_files
from chronomart.llm.vocabularies import open_vocabulary, resolve_vocabulary_path
from tests.comparison import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS

SEPARATOR_TOKEN_ID = 50256


@pytest.mark.parametrize(("id_bytes", "block_tokens"), [(2, 1), (2, 4), (4, 1000)])
def test_counts_documents_across_block_boundaries(
    shuffling_spark, tmp_path, id_bytes, block_tokens
):
    # The separator's bytes also appear unaligned across the two IDs after it; that match must be ignored.
    first_file_ids = [
        1,
        2,
        3,
        SEPARATOR_TOKEN_ID,
        0x5000,
        0x00C4,
        *[7] * 9,
        SEPARATOR_TOKEN_ID,
        SEPARATOR_TOKEN_ID,
        8,
        9,
    ]
    for name, ids in {
        "a 100%.bin": first_file_ids,
        "b.bin": [SEPARATOR_TOKEN_ID],
        "empty.bin": [],
    }.items():
        (tmp_path / name).write_bytes(
            np.array(ids, f"<u{id_bytes}").tobytes() + b"\x01" * (name == "b.bin")
        )
    rows = collect_sorted_rows(
        count_tokens(
            shuffling_spark, str(tmp_path), SEPARATOR_TOKEN_ID, id_bytes, block_tokens
        )
    )
    assert [(file.rpartition("/")[2], *rest) for file, *rest in rows] == [
        ("a 100%.bin", 0, 0, 3, True),
        ("a 100%.bin", 1, 4, 11, True),
        ("a 100%.bin", 2, 16, 0, True),
        ("a 100%.bin", 3, 17, 2, False),
        ("b.bin", 0, 0, 0, True),
    ]


def test_scans_files_on_hadoop_only_filesystem(spark, tmp_path):
    np.array([1, 2, 3, SEPARATOR_TOKEN_ID, 4, 5], "<u2").tofile(tmp_path / "tokens.bin")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tokens.link./mounted", tmp_path.as_uri()
    )
    counts_df = count_tokens(
        spark, "viewfs://tokens/mounted", SEPARATOR_TOKEN_ID, block_tokens=2
    )
    assert collect_sorted_rows(counts_df.drop("file")) == [
        (0, 0, 3, True),
        (1, 4, 2, False),
    ]


def test_written_token_files_have_expected_ids_and_counts(spark, documents, tmp_path):
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    output_dir = tmp_path / "tokens"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]

    write_token_files(
        documents(EDGE_CASE_TEXTS).coalesce(1),
        str(output_dir),
        open_vocabulary(path),
        SEPARATOR_TOKEN_ID,
    )

    (part_file,) = output_dir.glob("part-*")
    assert np.fromfile(part_file, "<u2").tolist() == [
        token for ids in expected for token in (*ids, SEPARATOR_TOKEN_ID)
    ]
    counts_df = count_tokens(
        spark, str(output_dir), SEPARATOR_TOKEN_ID, block_tokens=8
    ).select("ordinal", "n_tokens")
    assert collect_sorted_rows(counts_df) == list(enumerate(map(len, expected)))


def test_empty_input_returns_no_counts(spark, documents, tmp_path):
    vocabulary = open_vocabulary(resolve_vocabulary_path("byte_bpe_50k.tiktoken"))
    write_token_files(
        documents([]), str(tmp_path / "tokens"), vocabulary, SEPARATOR_TOKEN_ID
    )
    assert count_tokens(spark, str(tmp_path / "tokens"), SEPARATOR_TOKEN_ID).isEmpty()


def test_rejects_separator_that_collides_with_text_token(documents, tmp_path):
    vocabulary = open_vocabulary(resolve_vocabulary_path("byte_bpe_50k.tiktoken"))
    with pytest.raises(PythonException, match="id of ordinary text"):
        write_token_files(
            documents(["!"]), str(tmp_path / "tokens"), vocabulary, separator=0
        )


def test_cli_counts_tokens_in_directory(spark, tmp_path):
    (tmp_path / "tokens").mkdir()
    np.array([5, 6, 0, 7, 0], "<u4").tofile(tmp_path / "tokens" / "a.bin")
    options = f"--source-dir {tmp_path}/tokens --separator 0 --id-bytes 4 --output {tmp_path}/counts"
    assert main(["count_tokens", *options.split()], discover_jobs([token_files])) == 0
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/counts").select("ordinal", "n_tokens")
    ) == [(0, 2), (1, 1)]
