"""Listener churn prediction."""

import datetime
import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.operators.audience import daily_plays
from playlytics.workspace import materialize_with

_LOOKBACK_DAYS = (7, 14, 28, 56, 112)
_MAX_ITERATIONS = 300

_log = logging.getLogger(__name__)


def predict_churn_risk(
    plays: DataFrame,
    cutoff: datetime.date,
    horizon_days: int = 14,
    training_periods: int = 8,
) -> DataFrame:
    """Predict the ``risk`` of no plays in the next ``horizon_days`` for each listener active before ``cutoff``.

    A logistic regression is trained on ``training_periods`` earlier cutoffs, one horizon apart, whose
    outcomes are already known. Plays on or after ``cutoff`` are never used.
    """
    daily_counts = daily_plays(plays).filter(F.col("day") < cutoff)
    is_training = F.col("lesson") > 0
    examples, metrics = materialize_with(
        _build_examples(daily_counts, cutoff, horizon_days, training_periods),
        cases=F.count_if(is_training),
        lapsed=F.count_if(is_training & (F.col("label") == 1)),
    )
    if 0 < metrics["lapsed"] < metrics["cases"]:
        risk = _fit_risk_expression(examples.filter(is_training))
    else:
        # Fitting requires both classes, so fall back to the Laplace-smoothed churn rate.
        risk = F.lit((metrics["lapsed"] + 1) / (metrics["cases"] + 2))
    return examples.filter(~is_training).select(
        "user_id", "plays", "idle_days", F.round(risk, 6).alias("risk")
    )


def _fit_risk_expression(examples: DataFrame) -> Column:
    """Fit the logistic regression and return its prediction as a column expression on ``features``."""
    training_df = examples.select(
        "label", array_to_vector("features").alias("features")
    )
    model = LogisticRegression(regParam=0.01, maxIter=_MAX_ITERATIONS, tol=1e-4).fit(
        training_df
    )
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        _log.warning(
            "The lapse model had not converged after %d iterations", _MAX_ITERATIONS
        )
    terms = (
        float(weight) * F.col("features")[index]
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _build_examples(
    daily_counts: DataFrame,
    cutoff: datetime.date,
    horizon_days: int,
    training_periods: int,
) -> DataFrame:
    """Build one example per listener and cutoff with prior activity. ``lesson`` 0 is the prediction cutoff."""
    age = F.col("age")
    past_age = F.when(age > 0, age)
    idle_days = F.min(past_age)
    tenure_days = F.max(past_age)
    active_days = F.count(past_age)
    play_count = F.sum(F.when(age > 0, F.col("plays")))
    # The fifth feature is the current inactivity relative to the listener's average gap between active days.
    features = [
        idle_days,
        tenure_days,
        active_days,
        play_count,
        idle_days * active_days / tenure_days,
    ]
    features += [F.count_if(past_age <= lookback) for lookback in _LOOKBACK_DAYS]
    return (
        daily_counts.repartition("user_id")
        .withColumn("lesson", F.explode(F.sequence(F.lit(0), F.lit(training_periods))))
        .withColumn(
            "age", F.datediff(F.lit(cutoff), "day") - F.col("lesson") * horizon_days
        )
        .groupBy("user_id", "lesson")
        .agg(
            play_count.alias("plays"),
            idle_days.alias("idle_days"),
            F.array(*[F.log1p(feature) for feature in features]).alias("features"),
            (F.count_if((age <= 0) & (age > -horizon_days)) == 0)
            .cast("double")
            .alias("label"),
        )
        .filter(F.isnotnull("idle_days"))
    )
