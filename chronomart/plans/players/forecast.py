"""Forecast each player's next season from their career to date."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronomart.operators.cumulative import unnest_history
from chronomart.plans.players.model import build_snapshot
from chronomart.scratch import materialize
from chronomart.sources.inputs import read_source


def player_points_forecast(
    spark: SparkSession, source_dir: str, season: int = 2021
) -> DataFrame:
    """Forecast next season's points per game for every player with points recorded in ``season``.

    Fits a ridge regression to the season-over-season change, using the cumulative snapshot of
    ``season`` so that no future data leaks in. Actuals are joined afterwards, where available.
    If the training set is empty, the forecast is the current season's value.
    """
    seasons = read_source(spark, source_dir, "player_seasons")
    careers = unnest_history(
        build_snapshot(seasons, season, attributes=False),
        ["player_name"],
        "season_stats",
    )
    examples = materialize(
        _build_training_examples(careers), "career-examples"
    ).withColumn("features", array_to_vector("features"))
    training_set = examples.filter(F.col("label").isNotNull())
    inference_set = examples.filter(F.col("season") == season)
    if training_set.isEmpty():
        predictions = inference_set.withColumn("prediction", F.lit(0.0))
    else:
        predictions = (
            LinearRegression(solver="normal", regParam=0.001)
            .fit(training_set)
            .transform(inference_set)
        )
    actuals = seasons.filter(F.col("season") == season + 1).select(
        "player_name", F.col("pts").alias("actual_pts")
    )
    return predictions.select(
        "player_name",
        F.col("pts").alias("last_pts"),
        F.greatest(F.col("pts") + F.col("prediction"), F.lit(0.0)).alias(
            "predicted_pts"
        ),
    ).join(actuals.distinct(), "player_name", "left")


def _build_training_examples(careers: DataFrame) -> DataFrame:
    """Build career-to-date ``features`` per season with non-null points; ``label`` is the next season's change."""
    player_window = Window.partitionBy("player_name").orderBy("season")
    cumulative_window = player_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    points = F.col("pts").cast("double")
    experience = F.col("season") - F.min("season").over(cumulative_window)
    diff_from_career_avg = points - F.avg(points).over(cumulative_window)
    features = [
        points,
        diff_from_career_avg,
        *(
            points - F.coalesce(F.lag(points, offset).over(player_window), points)
            for offset in (1, 2)
        ),
        # Scale by games played, since a season with few games is a noisier sample than a full one.
        diff_from_career_avg / F.sqrt(F.greatest("gp", F.lit(1))),
        experience,
        points * experience,
        points / (experience + 1),
    ]
    has_next_season = F.lead("season").over(player_window) == F.col("season") + 1
    return careers.filter(F.col("pts").isNotNull()).select(
        "player_name",
        "season",
        "pts",
        F.array(*features).alias("features"),
        F.when(has_next_season, F.lead(points).over(player_window) - points).alias(
            "label"
        ),
    )
