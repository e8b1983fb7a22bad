"""All-time play counts, combining a one-time historical backfill with streaming counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlytics.operators.charts import count_plays
from playlytics.operators.frames import merge_counts
from playlytics.operators.ratings import (
    MIN_LISTENERS,
    USER_TRACK_KEYS,
    filter_to_shared_tracks,
    count_user_track_plays,
    with_rating,
)
from playlytics.schemas import string_columns
from playlytics.sources.batched import KeyedTable
from playlytics.streaming.runner import Schedule, start_foreach_batch


class PlayTotals:
    """Play counts per key, with historical and streaming counts stored separately and summed on read.

    Streaming counts are held in Spark's state store, so a batch writes only its updated keys and reads no table.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        schema = f"{string_columns(*keys)}, plays bigint"
        self.history = KeyedTable(spark, f"{path}/history", schema, keys)
        self.stream = KeyedTable(spark, f"{path}/stream", schema, keys)

    def read(self) -> DataFrame:
        """Return one row per key, with ``history_plays``, ``stream_plays`` and their sum, ``plays``."""
        history = self.history.read()
        stream = self.stream.read()
        counts = history.withColumnRenamed(
            "plays", "history_plays"
        ), stream.withColumnRenamed("plays", "stream_plays")
        return merge_counts(self.stream.keys, *counts).withColumn(
            "plays", F.col("history_plays") + F.col("stream_plays")
        )


def open_track_totals(spark: SparkSession, path: str) -> PlayTotals:
    """Open the output table of ``start_track_totals``."""
    return PlayTotals(spark, path, ["track_key"])


def start_track_totals(
    messages: DataFrame, totals: PlayTotals, schedule: Schedule, history: DataFrame
) -> StreamingQuery:
    """Maintain all-time play counts per track. ``history`` is read only on the first run."""

    def count_by_track(plays: DataFrame) -> DataFrame:
        return count_plays(plays.filter(F.isnotnull("track_key")), "track_key")

    totals.history.seed(count_by_track(history))
    return start_foreach_batch(
        count_by_track(messages), totals.stream.upsert, totals.stream, schedule
    )


def open_pair_totals(spark: SparkSession, path: str) -> PlayTotals:
    """Open the output table of ``start_pair_totals``."""
    return PlayTotals(spark, path, USER_TRACK_KEYS)


def start_pair_totals(
    messages: DataFrame, totals: PlayTotals, schedule: Schedule, history: DataFrame
) -> StreamingQuery:
    """Maintain all-time play counts per user and track. ``history`` is read only on the first run."""
    totals.history.seed(count_user_track_plays(history))
    return start_foreach_batch(
        count_user_track_plays(messages), totals.stream.upsert, totals.stream, schedule
    )


def current_ratings(
    totals: PlayTotals, min_listeners: int = MIN_LISTENERS
) -> DataFrame:
    """Build the rating matrix from user-track totals, for tracks with at least ``min_listeners`` listeners."""
    return with_rating(
        filter_to_shared_tracks(
            totals.read().select(*USER_TRACK_KEYS, "plays"), min_listeners
        )
    ).drop("listeners")
