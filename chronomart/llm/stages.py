"""Run a pipeline of document stages with checkpoints, so that an interrupted run can resume."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.scratch import new_scratch_path
from chronomart.sources.folders import Folder

logger = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    spark: SparkSession,
    source_dir: str,
    stages: Sequence[Stage],
    work_dir: str | None = None,
) -> DataFrame:
    """Apply ``stages`` to the ``documents`` table, writing each result under ``work_dir`` and reading it back.

    ``work_dir`` defaults to a new directory in shared scratch storage. Passing that of an earlier run
    reuses its completed stages, unless an input file or an upstream stage has changed. Stages are
    identified by position and name, so use a new directory after changing a stage's logic. Outputs are
    never overwritten: each stage attempt writes to its own directory.
    """
    work_folder = Folder(spark, work_dir or new_scratch_path(spark, "pipeline"))
    table_path = f"{source_dir}/documents.parquet"
    docs = spark.read.parquet(table_path)
    input_version = _listing_digest(spark, table_path)
    for stage_number, (name, stage) in enumerate(stages, start=1):
        stage_id = f"{stage_number}-{name}"
        checkpoint = work_folder.note(stage_id)
        if (
            checkpoint.get("input") != input_version
            or not (work_folder / checkpoint["output"]).exists()
        ):
            checkpoint = {
                "input": input_version,
                "output": f"{stage_id}-{uuid.uuid4().hex}",
            }
            stage(spark, docs, source_dir).write.parquet(
                (work_folder / checkpoint["output"]).path
            )
            work_folder.write_note(stage_id, checkpoint)
        docs = spark.read.parquet((work_folder / checkpoint["output"]).path)
        input_version = checkpoint["output"]
        logger.info(
            "the result of %s is in %s", name, (work_folder / input_version).path
        )
    return docs


def _listing_digest(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of a table's files without reading their contents."""
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return str(
        files.select(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    )
