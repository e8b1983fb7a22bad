"""Queries for training, evaluating and serving the recommendation model."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from playlytics.operators import evaluation, recommend, taste
from playlytics.operators.ratings import (
    compute_implicit_ratings,
    count_user_track_plays,
)
from playlytics.plans import recommendations as jobs
from playlytics.queries import sql_terms as terms
from playlytics.schemas import CUTOFF
from playlytics.sources.models import load_model
from playlytics.sources.snapshot import Snapshot
from playlytics.sources.tables import scratch_table
from playlytics.workspace import scratch_folder, scratch_scope


def train_taste_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the taste model, then load and return its user and track factors."""
    path = f"{scratch_folder(spark)}/model"
    jobs.train_taste_model(Snapshot(spark, data_dir).history(), path)
    return load_model(spark, path).factors


def recommend_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the text archive, then store and return the top 10 unplayed tracks per user."""
    table = scratch_table(spark)
    with scratch_scope():
        jobs.recommend_tracks(
            spark, Snapshot(spark, data_dir).history_files(compression="gzip"), table
        )
    return recommend.unnest_recommendations(table.read())


def recommendation_preview(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """Return one user's five highest-rated tracks alongside their top five stored recommendations."""
    snapshot = Snapshot(spark, data_dir)
    table = scratch_table(spark)
    jobs.recommend_tracks(spark, snapshot.path("play_history"), table)
    return recommend.preview(
        table.read(), compute_implicit_ratings(snapshot.history()), user_id
    )


def approx_recommend_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 10 unplayed tracks per user from the saved model, pruning marginal candidates."""
    matrix, model = jobs.train_temporary_model(Snapshot(spark, data_dir).history())
    return recommend.recommend_top_n_approx(model, matrix.ratings)


def recommend_for_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 tracks to each cold-start user first seen in the live slice, without retraining."""
    snapshot = Snapshot(spark, data_dir)
    _, model = jobs.train_temporary_model(snapshot.history())
    return jobs.recommend_for_newcomers(
        model, snapshot.live_plays(), scratch_table(spark)
    )


def similar_tracks_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's 10 nearest neighbours in the saved model."""
    _, model = jobs.train_temporary_model(Snapshot(spark, data_dir).history())
    return taste.find_similar_tracks(model)


def taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by their latent factors."""
    _, model = jobs.train_temporary_model(Snapshot(spark, data_dir).history())
    return taste.cluster_listeners(model)


def evaluate_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model and a popularity baseline against held-out plays after the cutoff."""
    snapshot = Snapshot(spark, data_dir)
    return jobs.evaluate_recommender(
        snapshot.history(), snapshot.live_plays(), scratch_table(spark)
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the popularity bias and long-tail coverage of the model's recommendations."""
    matrix, model = jobs.train_temporary_model(Snapshot(spark, data_dir).history())
    top_n_df = recommend.recommend_top_n(
        model.users, recommend.build_track_index(model.tracks), matrix.ratings
    )
    return evaluation.recommendation_exposure(top_n_df, matrix.ratings)


def tune_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the model's rank and regularisation, validating on the last month before the cutoff."""
    cutoff = datetime.date.fromisoformat(CUTOFF)
    validation_start = (cutoff - datetime.timedelta(days=1)).replace(day=1)
    return evaluation.tune_recommender(
        Snapshot(spark, data_dir).history(), validation_start, cutoff
    )


def popular_unheard_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return one document per user with their top 10 unplayed tracks by listener count."""
    table = scratch_table(spark)
    jobs.store_popular_tracks(Snapshot(spark, data_dir).history(), table)
    return table.read()


POPULAR_UNHEARD_TRACKS_SQL = f"""
WITH pairs AS {terms.USER_TRACK_COUNTS},
     chart AS (SELECT *, row_number() OVER (ORDER BY score DESC, track_key) AS place
               FROM (SELECT DISTINCT track_key, listeners AS score FROM pairs WHERE listeners >= 2)
               JOIN {terms.LABELS} USING (track_key)),
     reach AS (SELECT user_id, unnest(generate_series(1, count(*) + 10)) AS place FROM pairs GROUP BY 1)
SELECT user_id, list(struct_pack(track_key, artist_name, track_name, score) ORDER BY place)[:10] AS recommendations
FROM reach JOIN chart USING (place) ANTI JOIN pairs USING (user_id, track_key) GROUP BY 1
"""


def recommend_by_colistening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 unplayed tracks per user by co-occurrence, each attributed to a track the user has played."""
    return recommend.colistening_recommendations(
        count_user_track_plays(Snapshot(spark, data_dir).history())
    )


RECOMMEND_BY_COLISTENING_SQL = f"""
WITH rated AS {terms.RATED_PAIRS},
     neighbours AS (
         SELECT a.track_key AS own, b.track_key AS other, count(*) AS overlap
         FROM rated AS a JOIN rated AS b ON a.user_id = b.user_id AND a.track_key <> b.track_key
         GROUP BY 1, 2 HAVING overlap >= 2
         QUALIFY row_number() OVER (PARTITION BY own ORDER BY overlap DESC, other) <= 20),
     candidates AS (
         SELECT user_id, other AS track_key, sum(overlap)::BIGINT AS score,
                first(own ORDER BY overlap DESC, own) AS because_key
         FROM rated JOIN neighbours ON own = track_key GROUP BY 1, 2)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, track_key)::INT AS rank,
       track_key, score, because_key
FROM candidates ANTI JOIN rated USING (user_id, track_key) QUALIFY rank <= 10
"""
