"""Incremental updates of user factors and recommendations between full training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlytics.kernels.listeners import count_pairs, update_heard
from playlytics.operators.frames import collect_ordered_list
from playlytics.operators.ratings import (
    USER_TRACK_KEYS,
    has_user_and_track,
    count_user_track_plays,
    with_rating,
)
from playlytics.operators.recommend import recommend_top_n, build_track_index
from playlytics.operators.taste import TasteModel, fold_in, compute_gram_matrix
from playlytics.sources.batched import AppendTable, KeyedTable
from playlytics.streaming.runner import Schedule, start_foreach_batch, apply_with_state
from playlytics.workspace import materialize

_COUNTS_SCHEMA = "user_id string, track_key string, plays bigint"


def open_live_recommendations(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of ``start_recommendation_refresh``. ``refreshed`` is false until the stream updates a row."""
    schema = (
        "user_id string, recommendations array<struct<track_key:string,score:double>>, "
        "known_tracks bigint, refreshed boolean, factors array<float>"
    )
    return KeyedTable(spark, path, schema, ["user_id"])


def start_recommendation_refresh(
    messages: DataFrame,
    table: KeyedTable,
    schedule: Schedule,
    history: DataFrame,
    model: TasteModel,
    n: int = 10,
) -> StreamingQuery:
    """Update each user's factors and top ``n`` unplayed tracks as their plays arrive.

    Users in a batch are refitted on all their plays, with the model's track factors held fixed.
    New users therefore get recommendations immediately, and a track is removed once it is played.

    ``history`` is the model's training data; it is read only on the first run. After that, Spark's
    state store holds each user's play counts per track, so a batch reads only its own users' state
    and no table. Each task pre-aggregates its plays, so a very active user shuffles few rows.
    """
    history_table = AppendTable(table.spark, f"{table.path}/history", _COUNTS_SCHEMA)
    index = build_track_index(model.tracks)
    gram = compute_gram_matrix(model)

    def build_recommendations(
        users: DataFrame, play_counts: DataFrame, refreshed: bool
    ) -> DataFrame:
        ranked_tracks = collect_ordered_list(F.struct("track_key", "score"), "rank")
        recommendations = (
            recommend_top_n(users, index, play_counts, n)
            .groupBy("user_id")
            .agg(ranked_tracks.alias("recommendations"))
        )
        return users.join(recommendations, "user_id", "left").withColumns(
            {"known_tracks": F.col("pairs"), "refreshed": F.lit(refreshed)}
        )

    def upsert_batch(play_counts: DataFrame, batch_id: int) -> None:
        table.upsert(
            build_recommendations(
                materialize(fold_in(with_rating(play_counts), model, gram)),
                play_counts,
                True,
            ),
            batch_id,
        )

    # Sorting makes the long track keys compress well, including in the shuffle to the state store.
    history_table.seed(
        count_user_track_plays(history).sortWithinPartitions("track_key")
    )
    if not table.is_seeded():
        table.seed(build_recommendations(model.users, history_table.read(), False))
    stream_counts = (
        messages.where(has_user_and_track())
        .select(*USER_TRACK_KEYS)
        .mapInPandas(lambda batches: count_pairs(batches), _COUNTS_SCHEMA)
    )
    counts = (
        history_table.stream_seed()
        .withColumn("streamed", F.lit(False))
        .union(stream_counts.select("*", F.lit(True)))
    )
    total_counts = apply_with_state(
        counts,
        "user_id",
        update_heard,
        _COUNTS_SCHEMA,
        "tracks array<string>, plays array<bigint>",
    )
    return start_foreach_batch(total_counts, upsert_batch, table, schedule)
