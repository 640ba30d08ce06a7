"""Churn prediction for active users, based on their activity histories."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.plans.activity.model import activity_histories
from chronomart.scratch import materialize

# A user is at risk if active within this many days up to a cutoff, and churns if inactive for as many days after it.
HORIZON_DAYS = 14


def user_churn_model(
    spark: SparkSession, source_dir: str, cutoff: date = date(2024, 2, 25)
) -> DataFrame:
    """Return the predicted churn probability and actual outcome for each user at risk on ``cutoff``.

    Trains a logistic regression on every weekly cutoff whose labels were fully known by ``cutoff``.
    If there is no training data, every probability is 0.5.
    """
    horizon = timedelta(days=HORIZON_DAYS)
    histories = materialize(
        activity_histories(spark, source_dir, cutoff + horizon), "activity-histories"
    )
    train_df = _build_training_examples(histories, _weekly_cutoffs(cutoff - horizon))
    at_risk_df = _build_training_examples(histories, F.lit([cutoff]))
    if train_df.isEmpty():
        predictions = at_risk_df.withColumn("churn_probability", F.lit(0.5))
    else:
        estimator = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4)
        model = estimator.fit(
            train_df.withColumn("label", F.col("churned").cast("double"))
        )
        # Use class 0, which is always in the probability vector, even if no user churned in the training data.
        predictions = model.transform(at_risk_df).withColumn(
            "churn_probability", 1 - vector_to_array("probability")[0]
        )
    return predictions.select("user_id", "churn_probability", "churned")


def _weekly_cutoffs(last_cutoff: date) -> Column:
    """Return the weekly cutoff dates, up to and including ``last_cutoff``, on which the user was at risk."""

    def get_cutoffs_in_horizon(day: Column) -> Column:
        first_cutoff = F.date_add(
            day, F.pmod(F.datediff(F.lit(last_cutoff), day), F.lit(7))
        )
        return F.array(
            *(F.date_add(first_cutoff, offset) for offset in range(0, HORIZON_DAYS, 7))
        )

    return F.filter(
        F.array_distinct(
            F.flatten(F.transform("dates_active", get_cutoffs_in_horizon))
        ),
        lambda day: day <= last_cutoff,
    )


def _build_training_examples(histories: DataFrame, cutoffs: Column) -> DataFrame:
    """Build ``features`` from past activity and the ``churned`` label for each cutoff and at-risk user."""
    ages, past_ages = F.col("ages"), F.col("past")

    def count_active_days(lookback_days: int) -> Column:
        return F.size(F.filter(past_ages, lambda age: age < lookback_days))

    idle_days = F.array_min(past_ages)
    tenure = F.array_max(past_ages) + 1
    # Current inactivity as a multiple of the user's typical gap between active days.
    idle_ratio = idle_days * F.size(past_ages) / (tenure - idle_days + 7)
    features = [
        idle_days,
        F.log1p(idle_days),
        F.log1p(idle_ratio),
        *(F.log1p(count_active_days(n)) for n in (7, 14, 28)),
    ]
    return (
        histories.withColumn("cutoff", F.explode(cutoffs))
        .withColumn(
            "ages", F.transform("dates_active", lambda day: F.datediff("cutoff", day))
        )
        .withColumn("past", F.filter(ages, lambda age: age >= 0))
        .filter(idle_days < HORIZON_DAYS)
        .select(
            "user_id",
            array_to_vector(F.array(*features)).alias("features"),
            (~F.exists(ages, lambda age: age.between(-HORIZON_DAYS, -1))).alias(
                "churned"
            ),
        )
    )
