"""Rating matrix queries."""

from pyspark.sql import DataFrame, SparkSession

from playlytics.operators import evaluation, ratings
from playlytics.queries import sql_terms as terms
from playlytics.sources.snapshot import Snapshot


def user_track_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per user and track."""
    return ratings.count_user_track_plays(Snapshot(spark, data_dir).history())


USER_TRACK_COUNTS_SQL = (
    f"SELECT user_id, track_key, plays FROM {terms.USER_TRACK_COUNTS}"
)


def listeners_per_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct listeners per track."""
    return ratings.listeners_per_track(user_track_counts(spark, data_dir))


LISTENERS_PER_TRACK_SQL = (
    f"SELECT DISTINCT track_key, listeners FROM {terms.USER_TRACK_COUNTS}"
)


def implicit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log-scaled implicit ratings for tracks with more than one listener."""
    return ratings.compute_implicit_ratings(Snapshot(spark, data_dir).history())


IMPLICIT_RATINGS_SQL = f"SELECT *, ln(1 + plays) AS rating FROM {terms.RATED_PAIRS}"


def rating_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rating matrix size before and after dropping tracks with a single listener."""
    return ratings.summarize_rating_matrix(Snapshot(spark, data_dir).history())


_MATRIX_SIZE = """count(*) AS pairs, count(DISTINCT user_id) AS users, count(DISTINCT track_key) AS tracks,
       coalesce(sum(plays), 0)::BIGINT AS plays"""

RATING_MATRIX_SUMMARY_SQL = f"""
SELECT 'all' AS stage, {_MATRIX_SIZE} FROM {terms.USER_TRACK_COUNTS}
UNION ALL SELECT 'kept', {_MATRIX_SIZE} FROM {terms.RATED_PAIRS}
"""


def rating_key_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense integer index used in training for each user and track in the rating matrix."""
    matrix = ratings.build_rating_matrix(user_track_counts(spark, data_dir))
    return ratings.union_users_and_tracks(matrix.users, matrix.tracks)


RATING_KEY_INDEX_SQL = f"""
SELECT *, (row_number() OVER (PARTITION BY kind ORDER BY pairs DESC, entity) - 1)::INT AS idx
FROM (SELECT 'user' AS kind, user_id AS entity, count(*) AS pairs FROM {terms.RATED_PAIRS} GROUP BY 2
      UNION ALL SELECT 'track', track_key, count(*) FROM {terms.RATED_PAIRS} GROUP BY 2)
"""


def user_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's five most played tracks, excluding tracks with a single listener."""
    return ratings.user_favorites(implicit_ratings(spark, data_dir))


USER_FAVORITES_SQL = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, track_key)::INT AS rank, track_key, plays
FROM {terms.RATED_PAIRS} QUALIFY rank <= 5
"""


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down live plays into recommendable, previously heard and cold-start (new user or track) categories."""
    return evaluation.cold_start_coverage(
        implicit_ratings(spark, data_dir), Snapshot(spark, data_dir).live_plays()
    )


COLD_START_COVERAGE_SQL = f"""
WITH rated AS {terms.RATED_PAIRS},
     live AS (SELECT *, user_id IN (SELECT user_id FROM rated) AS known_user,
                     track_key IN (SELECT track_key FROM rated) AS known_track
              FROM {terms.LIVE_PLAYS} WHERE user_id IS NOT NULL AND track_key IS NOT NULL)
SELECT CASE WHEN NOT known_user AND NOT known_track THEN 'both_new' WHEN NOT known_user THEN 'new_user'
            WHEN NOT known_track THEN 'new_track' WHEN listeners IS NULL THEN 'recommendable' ELSE 'heard' END
           AS category,
       count(*) AS plays, count(DISTINCT user_id) AS users, count(DISTINCT track_key) AS tracks,
       count(*) / (SELECT count(*) FROM live) AS share
FROM live LEFT JOIN rated USING (user_id, track_key) GROUP BY 1
"""
