"""Evaluate recommenders against listeners' subsequent plays."""

import datetime
import itertools
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlytics.operators.frames import merge_counts, union_all, total
from playlytics.operators.plays import with_utc_datetime
from playlytics.operators.ranking import top_n
from playlytics.operators.ratings import (
    USER_TRACK_KEYS,
    listeners_per_track,
    build_rating_matrix,
    count_user_track_plays,
)
from playlytics.operators.recommend import (
    recommend_top_n,
    exclude_played_tracks,
    build_track_index,
)
from playlytics.operators.skew import salted_joins
from playlytics.operators.taste import ModelSettings, fit_taste_model
from playlytics.session import run_concurrently
from playlytics.workspace import materialize, materialize_with


def target_pairs(holdout: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the holdout pairs whose user and track both appear in ``ratings``, but not together."""
    known_pairs = _with_known_flags(holdout.select(*USER_TRACK_KEYS), ratings).filter(
        F.col("known_user") & F.col("known_track")
    )
    return exclude_played_tracks(known_pairs.select(*USER_TRACK_KEYS), ratings)


def score_lists(recommendations: DataFrame, targets: DataFrame, n: int) -> DataFrame:
    """Return one row with counts of ``users`` with targets, ``targets`` and ``hits``, plus precision and recall."""
    joined = targets.join(
        recommendations.select(*USER_TRACK_KEYS, "rank"), list(USER_TRACK_KEYS), "left"
    )
    users = F.count_distinct("user_id")
    hits = F.count("rank")
    return joined.agg(
        users.alias("users"),
        F.count("*").alias("targets"),
        hits.alias("hits"),
        F.try_divide(hits, n * users).alias(f"precision_at_{n}"),
        F.try_divide(hits, F.count("*")).alias(f"recall_at_{n}"),
    )


def cold_start_coverage(ratings: DataFrame, live_plays: DataFrame) -> DataFrame:
    """Aggregate live plays by whether their user, their track, both or neither appear in ``ratings``."""
    ratings = materialize(ratings.select(*USER_TRACK_KEYS))
    play_counts, metrics = materialize_with(
        count_user_track_plays(live_plays), plays=total("plays")
    )
    category = (
        F.when(F.col("rated"), "heard")
        .when(F.col("known_user") & F.col("known_track"), "recommendable")
        .when(F.col("known_user"), "new_track")
        .when(F.col("known_track"), "new_user")
        .otherwise("both_new")
    )
    return (
        _with_known_flags(play_counts, ratings)
        .join(ratings.withColumn("rated", F.lit(True)), list(USER_TRACK_KEYS), "left")
        .groupBy(category.alias("category"))
        .agg(
            F.sum("plays").alias("plays"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("track_key").alias("tracks"),
            (F.sum("plays") / max(metrics["plays"], 1)).alias("share"),
        )
    )


def recommendation_exposure(
    recommendations: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Measure popularity bias by comparing recommendation and listening shares across track popularity buckets.

    Returns one row per listener-count bucket, from ``min_listeners`` to just under twice that. A bucket whose
    ``recommendation_share`` exceeds its ``listening_share`` is overrepresented by the recommender.
    """
    recommendation_counts = recommendations.groupBy("track_key").agg(
        F.count("*").alias("recommendations")
    )
    # Use the bit length to find the power of two without floating-point rounding errors.
    bucket = F.pow(2, F.length(F.bin("listeners")) - 1).cast("bigint")
    global_window = Window.partitionBy()
    return (
        merge_counts("track_key", listeners_per_track(ratings), recommendation_counts)
        .groupBy(bucket.alias("min_listeners"))
        .agg(
            F.count("*").alias("tracks"),
            F.count_if(F.col("recommendations") > 0).alias("tracks_recommended"),
            F.sum("recommendations").alias("recommendations"),
            *[
                F.try_divide(
                    F.sum(count_col), F.sum(F.sum(count_col)).over(global_window)
                ).alias(share_col)
                for count_col, share_col in (
                    ("listeners", "listening_share"),
                    ("recommendations", "recommendation_share"),
                )
            ],
        )
    )


def tune_recommender(
    plays: DataFrame,
    validate_from: datetime.date,
    validate_until: datetime.date,
    ranks: Sequence[int] = (10, 20),
    regularisations: Sequence[float] = (0.01, 0.1),
    settings: ModelSettings = ModelSettings(),
    n: int = 10,
) -> DataFrame:
    """Run a grid search, training on plays before ``validate_from`` and validating from that day on.

    ``validate_until`` is exclusive. The ``chosen`` model has the most hits; ties go to the simpler model.
    """
    dated_plays = with_utc_datetime(plays.dropna(subset=USER_TRACK_KEYS)).withColumn(
        "day", F.col("clock").cast("date")
    )
    play_counts = materialize(
        dated_plays.filter(F.col("day") < validate_until)
        .groupBy(*USER_TRACK_KEYS)
        .agg(F.count_if(F.col("day") < validate_from).alias("plays"))
        .sortWithinPartitions("track_key")
    )
    matrix = build_rating_matrix(play_counts.filter(F.col("plays") > 0))
    targets = materialize(
        target_pairs(play_counts.filter(F.col("plays") == 0), matrix.ratings)
    )

    def run_trial(rank: int, regularisation: float) -> DataFrame:
        model = fit_taste_model(
            matrix, replace(settings, rank=rank, regularisation=regularisation)
        )
        recommendations = recommend_top_n(
            model.users, build_track_index(model.tracks), matrix.ratings, n
        )
        param_columns = F.lit(rank).alias("model_rank"), F.lit(
            float(regularisation)
        ).alias("regularisation")
        return score_lists(recommendations, targets, n).select(
            *param_columns, "targets", "hits", f"recall_at_{n}"
        )

    trials = run_concurrently(
        *[
            partial(run_trial, *params)
            for params in itertools.product(ranks, regularisations)
        ]
    )
    ranked = top_n(
        union_all(*trials),
        [F.desc("hits"), "model_rank", F.desc("regularisation")],
        len(trials),
    )
    return ranked.withColumn("chosen", F.col("rank") == 1).drop("rank")


def _with_known_flags(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``known_user`` and ``known_track``: true if the key appears in ``ratings``, otherwise null."""
    flags = {"user_id": "known_user", "track_key": "known_track"}
    lookups = [
        (ratings.select(key).distinct().withColumn(flag, F.lit(True)), key)
        for key, flag in flags.items()
    ]
    return salted_joins(pairs, *lookups, how="left")
