"""Jobs that train the taste model and write and evaluate recommendations."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.operators import recommend
from playlytics.operators.catalog import track_labels
from playlytics.operators.evaluation import score_lists, target_pairs
from playlytics.operators.frames import union_all
from playlytics.operators.ratings import (
    MIN_LISTENERS,
    RatingMatrix,
    build_rating_matrix,
    count_user_track_plays,
    with_rating,
)
from playlytics.operators.skew import salted_join
from playlytics.operators.taste import (
    ModelSettings,
    TasteModel,
    fit_taste_model,
    fold_in,
)
from playlytics.plans.reports import log_report
from playlytics.session import run_concurrently
from playlytics.sources.models import load_model, save_model
from playlytics.sources.play_files import Files, read_history
from playlytics.sources.tables import Table
from playlytics.workspace import materialize, scratch_folder, scratch_scope


@dataclass(frozen=True)
class TrainingReport:
    """Number of user-track pairs, users and tracks in the training set."""

    pairs: int
    users: int
    tracks: int


def train_taste_model(
    plays: DataFrame,
    model_path: str,
    settings: ModelSettings = ModelSettings(),
    min_listeners: int = MIN_LISTENERS,
) -> RatingMatrix:
    """Fit the model to the plays, save it for ``load_model``, and return the training rating matrix."""
    matrix = build_rating_matrix(count_user_track_plays(plays), min_listeners)
    save_model(fit_taste_model(matrix, settings), model_path)
    return matrix


def train_temporary_model(plays: DataFrame) -> tuple[RatingMatrix, TasteModel]:
    """Train a model scoped to this Spark application, and return the rating matrix and the reloaded model."""
    model_path = f"{scratch_folder(plays.sparkSession)}/model"
    return train_taste_model(plays, model_path), load_model(
        plays.sparkSession, model_path
    )


@scratch_scope()
def recommend_tracks(
    spark: SparkSession,
    archive_path: Files,
    table: Table,
    settings: ModelSettings = ModelSettings(),
    n: int = 10,
    min_listeners: int = MIN_LISTENERS,
) -> TrainingReport:
    """Train on the archive and overwrite the table with one document of recommended unplayed tracks per listener."""
    # Read the archive twice to avoid carrying display names on every user-track pair.
    matrix = build_rating_matrix(
        count_user_track_plays(read_history(spark, archive_path, ordered=False)),
        min_listeners,
    )
    model, labels_df = run_concurrently(
        lambda: fit_taste_model(matrix, settings),
        lambda: materialize(track_labels(read_history(spark, archive_path))),
    )
    ranked_df = recommend.recommend_top_n(
        model.users, recommend.build_track_index(model.tracks), matrix.ratings, n
    )
    computed_at = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    table.replace(
        recommend.build_recommendation_documents(ranked_df, labels_df, computed_at)
    )
    return log_report(
        TrainingReport(matrix.pair_count, model.users.count(), matrix.track_count)
    )


@scratch_scope()
def store_popular_tracks(plays: DataFrame, table: Table, n: int = 10) -> None:
    """Overwrite the table with each listener's top unplayed tracks by listener count. No model is required."""
    ranked_df = recommend.recommend_popular(
        materialize(count_user_track_plays(plays)), n
    )
    table.replace(
        recommend.nest_recommendations(
            recommend.label_candidates(ranked_df, track_labels(plays))
        )
    )


def recommend_for_newcomers(
    model: TasteModel, live: DataFrame, factors_table: Table, n: int = 10
) -> DataFrame:
    """Recommend tracks to cold-start live listeners without retraining. Their factors overwrite ``factors_table``."""
    play_counts_df = materialize(
        salted_join(
            count_user_track_plays(live),
            model.users.select("user_id"),
            "user_id",
            "left_anti",
        )
    )
    factors_table.replace(fold_in(with_rating(play_counts_df), model))
    user_factors_df = factors_table.read()
    ranked_df = recommend.recommend_top_n(
        user_factors_df, recommend.build_track_index(model.tracks), play_counts_df, n
    )
    return ranked_df.join(user_factors_df, "user_id").select(
        "user_id", "rank", F.col("pairs").alias("known_tracks"), "track_key", "score"
    )


def evaluate_recommender(
    history: DataFrame,
    live: DataFrame,
    recs_table: Table,
    settings: ModelSettings = ModelSettings(),
    n: int = 10,
) -> DataFrame:
    """Evaluate the ``'model'`` and the ``'popular'`` baseline against the live plays.

    Overwrites ``recs_table`` with the recommendations from both methods.
    """
    matrix = build_rating_matrix(count_user_track_plays(history))
    targets_df = materialize(target_pairs(count_user_track_plays(live), matrix.ratings))
    eval_users_df = targets_df.select("user_id").distinct()

    def recommend_with_model() -> DataFrame:
        model = fit_taste_model(matrix, settings)
        user_factors_df = model.users.join(eval_users_df, "user_id", "left_semi")
        return recommend.recommend_top_n(
            user_factors_df,
            recommend.build_track_index(model.tracks),
            matrix.ratings,
            n,
        )

    def recommend_by_popularity() -> DataFrame:
        return recommend.recommend_popular(matrix.ratings, n).join(
            eval_users_df, "user_id", "left_semi"
        )

    recs_by_method = dict(
        zip(
            ("model", "popular"),
            run_concurrently(recommend_with_model, recommend_by_popularity),
        )
    )
    recs_table.replace(
        union_all(
            *[
                df.withColumn("method", F.lit(method))
                for method, df in recs_by_method.items()
            ]
        )
    )
    recs_df = recs_table.read()
    return union_all(
        *[
            score_lists(
                recs_df.filter(F.col("method") == method), targets_df, n
            ).select(F.lit(method).alias("method"), "*")
            for method in recs_by_method
        ]
    )
