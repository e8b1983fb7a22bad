"""Queries for publishing to the plays topic and computing windowed aggregations from it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.functions.times import format_epoch_second
from playlytics.operators import messages
from playlytics.plans import live_replay, publishing
from playlytics.queries import sql_terms as terms
from playlytics.schemas import PLAY_MESSAGE
from playlytics.sources.batched import AppendTable
from playlytics.sources.snapshot import Snapshot
from playlytics.sources.topics import FolderTopic
from playlytics.streaming import lateness, live_counts
from playlytics.streaming.replay import replay_by_period
from playlytics.streaming.runner import Schedule, run_backlog, stop_when_drained
from playlytics.workspace import scratch_folder, scratch_scope

REPLAY_PACE = live_replay.ReplaySettings(start="2025-03-10T18:00:00Z", rate=20)

_WINDOW_START = f"strftime(opens, {terms.TIME_FORMAT}) AS window_start"
_WINDOW_END = f"strftime(opens + INTERVAL 5 MINUTE, {terms.TIME_FORMAT}) AS window_end"

# Plays that each 30-minute batch adds to windows not yet closed by the watermark.
_ADDED_BY_DELIVERY = f"""(
    WITH windowed AS (SELECT *, time_bucket(INTERVAL 30 MINUTE, arrived) AS delivery FROM {terms.WINDOWED_MESSAGES}),
         clocks AS (SELECT delivery, max(max(send_time)) OVER (ORDER BY delivery ROWS UNBOUNDED PRECEDING
                                                               EXCLUDE CURRENT ROW) AS latest
                    FROM windowed GROUP BY 1)
    SELECT delivery, opens, track_key, count(*) AS added FROM windowed JOIN clocks USING (delivery)
    WHERE latest IS NULL OR opens + INTERVAL 5 MINUTE > latest - INTERVAL 1 MINUTE GROUP BY 1, 2, 3)"""


def publish_live_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the live slice as JSON messages keyed by user, and read them back."""
    topic = FolderTopic(spark, scratch_folder(spark))
    with scratch_scope():
        publishing.publish_live_plays(
            spark, Snapshot(spark, data_dir).line_files("live_lines"), topic
        )
    return messages.decode_messages(topic.read()).select(
        F.col("msg_key").cast("string"), *PLAY_MESSAGE.names
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode topic records into typed plays, retaining and flagging malformed records."""
    decoded_df = messages.decode_messages(
        Snapshot(spark, data_dir).table("play_messages")
    )
    return decoded_df.select("message_id", "readable", *PLAY_MESSAGE.names, "send_time")


DECODE_MESSAGES_SQL = f"SELECT * EXCLUDE (arrived) FROM {terms.MESSAGES}"


def sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per sliding window and track in batch from the archived topic, for backfills."""
    return live_counts.sliding_counts(decode_messages(spark, data_dir))


SLIDING_COUNTS_SQL = f"""
SELECT {_WINDOW_START}, {_WINDOW_END}, track_key, first(artist_name ORDER BY artist_name NULLS FIRST) AS artist_name,
       first(track_name ORDER BY artist_name NULLS FIRST, track_name NULLS FIRST) AS track_name, count(*) AS plays
FROM {terms.WINDOWED_MESSAGES} GROUP BY opens, track_key
"""


def live_track_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic backlog and return the stored play counts per sliding window and track."""
    table = live_counts.open_live_counts(spark, scratch_folder(spark))
    run_backlog(
        live_counts.start_live_counts, Snapshot(spark, data_dir).message_stream(), table
    )
    return table.read()


LIVE_TRACK_COUNTS_SQL = SLIDING_COUNTS_SQL


def replay_live_slice(
    spark: SparkSession, data_dir: str, pace: live_replay.ReplaySettings = REPLAY_PACE
) -> DataFrame:
    """Replay the live slice into the running stream with advancing send times and return the stored counts."""
    table = live_counts.open_live_counts(spark, scratch_folder(spark))
    with scratch_scope():
        files = Snapshot(spark, data_dir).line_files("live_lines")
        topic = FolderTopic(spark, scratch_folder(spark))
        live_replay.replay_live_slice(
            spark, files, topic, table, scratch_folder(spark), pace
        )
    return table.read()


REPLAY_LIVE_SLICE_SQL = f"""
WITH sent AS (
    SELECT f[4] AS artist_name, f[6] AS track_name, f[7] AS track_key,
           strptime('{REPLAY_PACE.start}', {terms.TIME_FORMAT})
           + to_seconds((row_number() OVER (ORDER BY line_no) - 1) // {REPLAY_PACE.rate}) AS send_time
    FROM {terms.LIVE_FIELDS} WHERE len(f) = 7)
SELECT {_WINDOW_START}, {_WINDOW_END}, track_key, min(artist_name) AS artist_name,
       first(track_name ORDER BY artist_name, track_name) AS track_name, count(*) AS plays
FROM (SELECT *, date_trunc('minute', send_time) - to_minutes(unnest(range(5))) AS opens FROM sent)
GROUP BY opens, track_key
"""


def live_counts_from_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live count stream with its production ten-second trigger until the backlog is stored.

    The snapshot's topic and a folder stand in for the broker and the document store. The command
    ``live-counts`` runs the same stream against ``kafka://`` and ``mongodb://`` URIs.
    """
    table = live_counts.open_live_counts(spark, scratch_folder(spark))
    stream_df = Snapshot(spark, data_dir).message_stream()
    stop_when_drained(
        live_counts.start_live_counts(stream_df, table, Schedule(scratch_folder(spark)))
    )
    return table.read()


LIVE_COUNTS_FROM_BROKER_SQL = SLIDING_COUNTS_SQL


def live_counts_late_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute live counts by replaying the topic in 30-minute batches, restarting the stream for each."""
    topic = FolderTopic(spark, scratch_folder(spark))
    schedule = Schedule.once(scratch_folder(spark))
    table = live_counts.open_live_counts(spark, scratch_folder(spark))
    for _ in replay_by_period(Snapshot(spark, data_dir).table("play_messages"), topic):
        live_counts.start_live_counts(
            messages.decode_messages(topic.subscribe()), table, schedule
        ).awaitTermination()
    return table.read().select("window_start", "window_end", "track_key", "plays")


LIVE_COUNTS_LATE_RESTART_SQL = f"""
SELECT {_WINDOW_START}, {_WINDOW_END}, track_key, sum(added)::BIGINT AS plays
FROM {_ADDED_BY_DELIVERY} GROUP BY opens, track_key
"""


def live_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile live counts from the 30-minute replay with a batch recount, reporting missing plays per window."""
    return lateness.compute_live_count_drift(
        live_counts_late_restart(spark, data_dir), decode_messages(spark, data_dir)
    )


LIVE_COUNT_DRIFT_SQL = f"""
SELECT window_start, sum(recount.plays)::BIGINT AS plays, coalesce(sum(served.plays), 0)::BIGINT AS stored_plays,
       sum(recount.plays - coalesce(served.plays, 0))::BIGINT AS missing_plays,
       count(*) FILTER (recount.plays IS DISTINCT FROM served.plays) AS tracks_affected
FROM ({SLIDING_COUNTS_SQL}) AS recount
LEFT JOIN (SELECT window_start AS served_start, track_key, plays FROM ({LIVE_COUNTS_LATE_RESTART_SQL})) AS served
       ON served_start = window_start AND served.track_key IS NOT DISTINCT FROM recount.track_key
GROUP BY 1
"""


def lateness_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages the live count stream would drop at each of several watermark delays."""
    return lateness.lateness_losses(
        messages.decode_messages(Snapshot(spark, data_dir).table("play_messages"))
    )


LATENESS_LOSSES_SQL = f"""
WITH batched AS (SELECT *, epoch_us(arrived) // 10000000 AS batch FROM {terms.WINDOWED_MESSAGES}),
     clocked AS (SELECT *, max(send_time) OVER (ORDER BY batch RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS clock
                 FROM batched)
SELECT lateness_minutes, count(*) AS messages, count(*) FILTER (missed > 0) AS late,
       count(*) FILTER (missed = 5) AS lost
FROM (SELECT lateness_minutes,
             count(*) FILTER (opens + INTERVAL 5 MINUTE <= clock - to_minutes(lateness_minutes)) AS missed
      FROM (SELECT *, unnest([0, 1, 2, 5, 15, 30, 60]) AS lateness_minutes FROM clocked)
      GROUP BY lateness_minutes, message_id)
GROUP BY 1
"""


def live_batch_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three updated live counts and the number of updated rows for each 30-minute batch."""
    topic = FolderTopic(spark, scratch_folder(spark))
    schedule = Schedule.once(scratch_folder(spark))
    table = live_counts.open_live_counts(spark, scratch_folder(spark))
    schema = "delivery_start string, rank int, window_start string, track_key string, plays bigint, changed_rows bigint"
    reports = AppendTable(spark, scratch_folder(spark), schema)

    def append_report(period_start: int, leaders_df: DataFrame, batch_id: int) -> None:
        reports.append(
            leaders_df.withColumn(
                "delivery_start", format_epoch_second(F.lit(period_start))
            ),
            batch_id,
        )

    for start in replay_by_period(
        Snapshot(spark, data_dir).table("play_messages"), topic
    ):
        df = messages.decode_messages(topic.subscribe())
        live_counts.start_live_counts(
            df, table, schedule, report=partial(append_report, start)
        ).awaitTermination()
    return reports.read()


LIVE_BATCH_LEADERS_SQL = f"""
SELECT strftime(delivery, {terms.TIME_FORMAT}) AS delivery_start,
       row_number() OVER (PARTITION BY delivery ORDER BY plays DESC, opens, track_key NULLS FIRST)::INT AS rank,
       {_WINDOW_START}, track_key, plays, count(*) OVER (PARTITION BY delivery) AS changed_rows
FROM (SELECT *, (sum(added) OVER (PARTITION BY opens, track_key ORDER BY delivery))::BIGINT AS plays
      FROM {_ADDED_BY_DELIVERY})
QUALIFY rank <= 3
"""


def stream_window_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the leaderboard stream and return the three most played tracks per sliding window."""
    table = live_counts.open_leaderboard(spark, scratch_folder(spark))
    run_backlog(
        live_counts.start_leaderboard, Snapshot(spark, data_dir).message_stream(), table
    )
    return table.read()


STREAM_WINDOW_TOP_TRACKS_SQL = f"""
SELECT {_WINDOW_START}, row_number() OVER (PARTITION BY opens ORDER BY count(*) DESC, track_key)::INT AS rank,
       track_key, count(*) AS plays
FROM {terms.WINDOWED_MESSAGES} WHERE track_key IS NOT NULL GROUP BY opens, track_key QUALIFY rank <= 3
"""


def stream_surge_alerts(
    spark: SparkSession, data_dir: str, min_plays: int = 3, factor: float = 3
) -> DataFrame:
    """Return alerts for tracks whose play counts spike between consecutive five-minute tumbling windows."""
    table = live_counts.open_surge_alerts(spark, scratch_folder(spark))
    run_backlog(
        live_counts.start_surge_alerts,
        Snapshot(spark, data_dir).message_stream(),
        table,
        min_plays,
        factor,
    )
    return table.read()


STREAM_SURGE_ALERTS_SQL = f"""
WITH periods AS (SELECT time_bucket(INTERVAL 5 MINUTE, send_time) AS opens, track_key, count(*) AS plays
                 FROM {terms.MESSAGES} WHERE send_time IS NOT NULL AND track_key IS NOT NULL GROUP BY 1, 2)
SELECT {_WINDOW_START}, track_key, plays, coalesce(earlier, 0) AS previous_plays
FROM periods
LEFT JOIN (SELECT opens + INTERVAL 5 MINUTE AS opens, track_key, plays AS earlier FROM periods) USING (opens, track_key)
WHERE plays >= 3 AND plays >= 3 * previous_plays
"""


def approx_live_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and estimate distinct listeners and tracks per sliding window of the stream."""
    table = live_counts.open_live_audience(spark, scratch_folder(spark))
    run_backlog(
        live_counts.start_live_audience,
        Snapshot(spark, data_dir).message_stream(),
        table,
    )
    return table.read()
