"""Build the sparse user-track rating matrix used by all recommenders."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.functions.text import is_non_empty
from playlytics.operators.charts import count_plays
from playlytics.operators.frames import merge_counts, union_all, total
from playlytics.operators.ranking import with_row_number, top_n_per_group
from playlytics.operators.skew import salted_join
from playlytics.workspace import materialize, materialize_with

# Tracks with fewer listeners provide no collaborative filtering signal.
MIN_LISTENERS = 2

USER_TRACK_KEYS = ("user_id", "track_key")


@dataclass(frozen=True)
class RatingMatrix:
    """Ratings and the lookup tables that map users and tracks to dense integer IDs.

    ``users`` has ``user_id``, ``pairs`` and ``idx``; ``tracks`` has ``track_key``, ``pairs`` and ``idx``.
    ``ratings`` has both keys, ``track_idx``, ``plays`` and ``rating``. All three are cheap to reuse.
    """

    users: DataFrame
    tracks: DataFrame
    ratings: DataFrame
    pair_count: int
    track_count: int


def has_user_and_track() -> Column:
    """Return whether a play has a non-empty ``user_id`` and ``track_key``."""
    return is_non_empty("user_id") & is_non_empty("track_key")


def count_user_track_plays(plays: DataFrame) -> DataFrame:
    """Count plays per user and track, ignoring plays that are missing either key."""
    return count_plays(plays.filter(has_user_and_track()), *USER_TRACK_KEYS)


def listeners_per_track(play_counts: DataFrame) -> DataFrame:
    """Return each track's exact ``listeners`` count. Expects one row per user and track."""
    return play_counts.groupBy("track_key").agg(F.count("*").alias("listeners"))


def find_shared_tracks(
    play_counts: DataFrame, min_listeners: int = MIN_LISTENERS
) -> DataFrame:
    """Return tracks with at least ``min_listeners`` listeners, along with their ``listeners`` count."""
    return listeners_per_track(play_counts).filter(F.col("listeners") >= min_listeners)


def filter_to_shared_tracks(
    play_counts: DataFrame, min_listeners: int = MIN_LISTENERS
) -> DataFrame:
    """Keep the play counts of shared tracks and add each track's ``listeners`` count."""
    play_counts = materialize(play_counts)
    return salted_join(
        play_counts, find_shared_tracks(play_counts, min_listeners), "track_key"
    ).select(*play_counts.columns, "listeners")


def with_rating(play_counts: DataFrame) -> DataFrame:
    """Add ``rating`` as ``log1p(plays)``, so that very high play counts do not dominate."""
    return play_counts.withColumn("rating", F.log1p("plays"))


def compute_implicit_ratings(
    plays: DataFrame, min_listeners: int = MIN_LISTENERS
) -> DataFrame:
    """Compute one implicit rating for each user and shared track they played."""
    return with_rating(
        filter_to_shared_tracks(count_user_track_plays(plays), min_listeners)
    )


def index_keys(key_counts: DataFrame, key: str) -> DataFrame:
    """Assign each key a zero-based ``idx`` by descending ``pairs``. The mapping stays a distributed table."""
    indexed = with_row_number(key_counts, [F.desc("pairs"), key], "idx", start=0)
    return indexed.withColumn("idx", F.col("idx").cast("int"))


def build_rating_matrix(
    play_counts: DataFrame, min_listeners: int = MIN_LISTENERS
) -> RatingMatrix:
    """Build an indexed rating matrix from the play counts of shared tracks."""
    # Sorting makes a track's long keys adjacent, so they compress well when materialized and in later shuffles.
    play_counts = materialize(play_counts.sortWithinPartitions("track_key"))
    tracks = index_keys(
        find_shared_tracks(play_counts, min_listeners).withColumnRenamed(
            "listeners", "pairs"
        ),
        "track_key",
    )
    indexed_counts = salted_join(
        play_counts,
        tracks.select("track_key", F.col("idx").alias("track_idx")),
        "track_key",
    )
    ratings, metrics = materialize_with(
        with_rating(indexed_counts),
        pairs=F.count("*"),
        tracks=F.zeroifnull(F.max("track_idx") + 1),
    )
    users = index_keys(
        ratings.groupBy("user_id").agg(F.count("*").alias("pairs")), "user_id"
    )
    return RatingMatrix(users, tracks, ratings, metrics["pairs"], metrics["tracks"])


def union_users_and_tracks(users: DataFrame, tracks: DataFrame) -> DataFrame:
    """Union user and track rows into one table keyed by ``kind`` and ``entity``."""
    return union_all(
        users.select(F.lit("user").alias("kind"), "*").withColumnRenamed(
            "user_id", "entity"
        ),
        tracks.select(F.lit("track").alias("kind"), "*").withColumnRenamed(
            "track_key", "entity"
        ),
    )


def summarize_rating_matrix(
    plays: DataFrame, min_listeners: int = MIN_LISTENERS
) -> DataFrame:
    """Return the matrix size before (``all``) and after (``kept``) filtering to shared tracks."""
    play_counts = materialize(count_user_track_plays(plays))
    tracks = materialize(
        play_counts.groupBy("track_key").agg(
            F.count("*").alias("pairs"),
            F.sum("plays").alias("plays"),
            (F.count("*") >= min_listeners).alias("kept"),
        )
    )
    flagged = salted_join(play_counts, tracks.select("track_key", "kept"), "track_key")
    users = flagged.groupBy("user_id").agg(F.bool_or("kept").alias("kept"))
    subtotals = merge_counts(
        "kept",
        tracks.select("kept", "pairs", "plays", F.lit(1).alias("tracks")),
        users.select("kept", F.lit(1).alias("users")),
    )
    stages = [
        F.struct(
            F.lit(stage).alias("stage"),
            *[
                total(F.when(condition, F.col(name))).alias(name)
                for name in ("pairs", "users", "tracks", "plays")
            ],
        )
        for stage, condition in (("all", F.lit(True)), ("kept", F.col("kept")))
    ]
    return subtotals.agg(F.array(*stages).alias("stages")).select(F.inline("stages"))


def user_favorites(ratings: DataFrame, n: int = 5) -> DataFrame:
    """Return each user's ``n`` most played tracks in ``ratings``."""
    return top_n_per_group(
        ratings.select(*USER_TRACK_KEYS, "plays"),
        "user_id",
        [F.desc("plays"), "track_key"],
        n,
    )
