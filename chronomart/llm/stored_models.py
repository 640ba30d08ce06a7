"""Save and load trained models for reuse in later runs and on other corpora.

Weights are stored as Parquet, with the settings in a metadata file alongside them. The metadata is
written last and acts as a commit marker, so a partial write is never mistaken for a complete model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronomart.sources.folders import Folder


def write_model(path: str, model_type: str, weights: DataFrame, settings: dict) -> None:
    """Write a model's weights and settings to the directory ``path``, which must not already exist."""
    weights.write.parquet(path)
    Folder(weights.sparkSession, path).write_note(model_type, settings)


def read_model(
    spark: SparkSession, path: str, model_type: str
) -> tuple[DataFrame, dict]:
    """Read the weights and settings saved by ``write_model``."""
    settings = Folder(spark, path).note(model_type)
    if not settings:
        raise ValueError(f"{path} holds no complete {model_type}")
    return spark.read.parquet(path), settings
