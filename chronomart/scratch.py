"""Fault-tolerant storage of intermediate results that survives executor loss.

Materialized results go to the cluster's shared checkpoint directory. This module never deletes them:
as with Spark's own checkpoints, cleanup is left to the directory's retention policy.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_COALESCE_CACHED_PARTITIONS = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
_SETTINGS_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chronomart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_shared_folder(spark)}/chronomart/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and read them back to truncate their lineage.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate size statistics, so
    downstream joins broadcast the result only when it is small.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    output_df = rows.hint("rebalance", partition_by) if partition_by else rows
    output_df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions. Lineage is preserved, so lost blocks are recomputed.

    By default a cached result retains every shuffle partition, so a small table would be written as
    many tiny files. Spark reads the config that allows coalescing them only at the time of caching.
    """
    with _override_conf(rows.sparkSession, _COALESCE_CACHED_PARTITIONS, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    with _SETTINGS_LOCK:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)
