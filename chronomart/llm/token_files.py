"""Read and write flat token files: raw little-endian token ids, with a separator id after each document.

These files have no index, so counting tokens per document requires locating the separators.
Files are scanned in fixed-size blocks regardless of file size, and a prefix scan over per-block
summaries resolves the documents that cross block boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronomart.llm.arrays import binary_rows
from chronomart.llm.expressions import integer_divide
from chronomart.llm.frames import apply_text_kernel
from chronomart.llm.packing import encode_ids
from chronomart.llm.vocabularies import Vocabulary
from chronomart.operators.skew import shuffle_partitions
from chronomart.scratch import materialize
from chronomart.sources.folders import Folder

BLOCK_TOKENS = 4 << 20
# The id of <|endoftext|> in the common byte-level vocabulary of 50,257 ids.
END_OF_TEXT = 50256

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    separator: int,
    id_bytes: int = 2,
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = ("doc_id",),
) -> None:
    """Tokenise the texts and write flat files to the new directory ``path``, each sorted by ``order_by``.

    A null or empty text is written as just the separator, which must be an id that no text can produce.
    """

    def tokenise(texts: pa.Array) -> dict[str, pa.Array]:
        ids, offsets = vocabulary.encode(texts)
        if (ids == separator).any():
            raise ValueError(f"the separator {separator} is the id of ordinary text")
        return {"text": binary_rows(encode_ids(ids, id_bytes), offsets)}

    tokenised = apply_text_kernel(docs, tokenise, "text binary").sortWithinPartitions(
        *partition_by, *order_by
    )
    # The text writer emits each value's raw bytes followed by lineSep, which is set to the separator's bytes.
    # It also uses Spark's commit protocol, so retried tasks leave no partial files.
    line_sep = separator.to_bytes(id_bytes, "little").decode("latin-1")
    writer = tokenised.select(
        *partition_by, F.col("text").cast("string")
    ).write.partitionBy(*partition_by)
    writer.options(encoding="ISO-8859-1", lineSep=line_sep, maxRecordsPerFile=0).text(
        path
    )


def count_tokens(
    spark: SparkSession,
    source_dir: str,
    separator: int = END_OF_TEXT,
    id_bytes: int = 2,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens of every document in the token files under ``source_dir``.

    Returns one row per document with its ``file``, zero-based ``ordinal`` and ``start``, and ``n_tokens``
    excluding the separator. Consecutive separators delimit an empty document. Ids after a file's last
    separator form a document with ``terminated`` set to false; trailing bytes of an incomplete id are ignored.

    Each task reads only its own blocks, using Arrow. If only Spark can open the file system, a task reads
    a whole file instead, which limits files to under 2 GB.
    """
    files = spark.read.format("binaryFile").load(source_dir, recursiveFileLookup=True)
    blocks = (
        files.select(
            F.col("path").alias("file"),
            integer_divide(F.col("length"), id_bytes).alias("file_tokens"),
            "content",
        )
        .filter(F.col("file_tokens") > 0)
        .withColumn(
            "block",
            F.explode(
                F.sequence(F.lit(0), F.col("file_tokens") - 1, F.lit(block_tokens))
            ),
        )
    )
    if _arrow_can_open(Folder(spark, source_dir).uri()):
        blocks = blocks.drop("content").repartition(
            shuffle_partitions(spark), "file", "block"
        )
    else:
        first_byte = (F.col("block") * id_bytes + 1).cast("int")
        blocks = blocks.withColumn(
            "content", F.substring("content", first_byte, block_tokens * id_bytes)
        )

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start = row["block"]
                stop = min(row["block"] + block_tokens, row["file_tokens"])
                content = row.pop("content", None) or _read_bytes(
                    row["file"], start * id_bytes, stop * id_bytes
                )
                ids = np.frombuffer(content, f"<u{id_bytes}", stop - start)
                ends = start + np.flatnonzero(ids == separator)
                if stop == row["file_tokens"] and ids[-1] != separator:
                    ends = np.append(ends, stop)
                yield pa.RecordBatch.from_pylist([row | {"ends": ends}])

    scanned = blocks.mapInArrow(
        find_document_ends,
        "file string, file_tokens long, block long, ends array<long>",
    )
    return _add_block_offsets(materialize(scanned, "separators"))


def _resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    scheme, _, location = uri.partition(":")
    return FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )


def _arrow_can_open(uri: str) -> bool:
    try:
        _resolve_arrow_path(uri)
    except (OSError, pa.ArrowException):
        return False
    return True


def _read_bytes(file: str, start: int, stop: int) -> bytes:
    filesystem, path = _resolve_arrow_path(file)
    with filesystem.open_input_file(path) as input_file:
        return input_file.read_at(stop - start, start)


def _add_block_offsets(blocks: DataFrame) -> DataFrame:
    """Expand blocks into one row per document, using the document count and last end offset of preceding blocks."""
    preceding = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = blocks.select(
        "file",
        "block",
        F.size("ends").alias("n_ends"),
        F.array_max("ends").alias("last_end"),
    )
    block_offsets = summaries.select(
        "file",
        "block",
        F.coalesce(F.sum("n_ends").over(preceding), F.lit(0)).alias("first_ordinal"),
        F.coalesce(F.max("last_end").over(preceding), F.lit(-1)).alias("carried_end"),
    )

    def build_document(end: Column, index: Column) -> Column:
        start = F.coalesce(F.get("ends", index - 1), "carried_end") + 1
        return F.struct(
            (F.col("first_ordinal") + index).alias("ordinal"),
            start.alias("start"),
            (end - start).alias("n_tokens"),
            (end < F.col("file_tokens")).alias("terminated"),
        )

    return blocks.join(block_offsets, ["file", "block"]).select(
        "file", F.inline(F.transform("ends", build_document))
    )
