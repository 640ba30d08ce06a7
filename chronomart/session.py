"""Local SparkSession setup. On a cluster, use the session configured by spark-submit instead."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that only suit local mode, where Spark runs as a single process on a single disk.
LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    # Every sort and hash table allocates a whole page, by default 64 MB with a large heap.
    "spark.buffer.pageSize": "4m",
    # Keep all cores busy on small shuffles too.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Listing local directories on the driver is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Loads repeat the same query plans, so reuse their generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local session with one shuffle partition per core; ``settings`` override the defaults."""
    conf = {
        **LOCAL_SETTINGS,
        "spark.sql.shuffle.partitions": str(cores),
        **(settings or {}),
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("chronomart")
    return builder.config(map=conf).getOrCreate()
