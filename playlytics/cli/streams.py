"""CLI commands for streaming jobs, which run until stopped and resume from their checkpoints."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playlytics.operators.messages import decode_messages
from playlytics.operators.sessions import SESSION_GAP
from playlytics.schemas import PLAYLIST_COMMAND, WireNames
from playlytics.sources.models import load_model
from playlytics.sources.play_files import read_history
from playlytics.sources.tables import open_catalog, open_playlists
from playlytics.sources.topics import open_topic
from playlytics.streaming import ingest, listeners, recommendations, totals
from playlytics.streaming import live_counts as counts
from playlytics.streaming import playlists as playlist_streams
from playlytics.streaming.runner import Schedule
from playlytics.streaming.windows import SlidingWindows


@dataclass(frozen=True)
class StreamConfig:
    """Source, sink and trigger settings for a stream. With ``once``, it stops after processing the backlog."""

    source: str
    table: str
    checkpoint: str
    interval: str = Schedule.interval
    once: bool = False
    wire_names: WireNames = None

    @property
    def schedule(self) -> Schedule:
        """The stream's trigger and checkpoint settings."""
        return (
            Schedule.once(self.checkpoint)
            if self.once
            else Schedule(self.checkpoint, self.interval)
        )

    def messages(self, spark: SparkSession) -> DataFrame:
        """Stream decoded messages from ``source``, a directory or ``kafka://host:port/topic``."""
        return decode_messages(
            open_topic(spark, self.source).subscribe(), self.wire_names
        )


def live_counts(
    spark: SparkSession, feed: StreamConfig, windows: SlidingWindows
) -> StreamingQuery:
    """Maintain sliding-window play counts per track in a directory or MongoDB collection."""
    table = counts.open_live_counts(spark, feed.table, feed.wire_names)
    return counts.start_live_counts(feed.messages(spark), table, feed.schedule, windows)


def live_leaderboard(
    spark: SparkSession, feed: StreamConfig, windows: SlidingWindows, top: int = 3
) -> StreamingQuery:
    """Maintain a leaderboard of the most played tracks per sliding window."""
    table = counts.open_leaderboard(spark, feed.table)
    return counts.start_leaderboard(
        feed.messages(spark), table, feed.schedule, windows, top
    )


def live_audience(
    spark: SparkSession, feed: StreamConfig, windows: SlidingWindows
) -> StreamingQuery:
    """Maintain approximate distinct listener and track counts per sliding window."""
    table = counts.open_live_audience(spark, feed.table)
    return counts.start_live_audience(
        feed.messages(spark), table, feed.schedule, windows
    )


def surge_alerts(
    spark: SparkSession,
    feed: StreamConfig,
    min_plays: int = 3,
    factor: float = 3,
    lateness: str = "1 hour",
) -> StreamingQuery:
    """Emit an alert when a track's play count spikes between consecutive five-minute windows.

    Messages more than ``--lateness`` behind the newest message are dropped and reported as late.
    """
    table = counts.open_surge_alerts(spark, feed.table)
    return counts.start_surge_alerts(
        feed.messages(spark), table, feed.schedule, min_plays, factor, lateness=lateness
    )


def feed_health(spark: SparkSession, feed: StreamConfig) -> StreamingQuery:
    """Monitor the topic's per-minute volume, data quality issues and latency."""
    return ingest.start_feed_health(
        feed.messages(spark), ingest.open_feed_health(spark, feed.table), feed.schedule
    )


def archive_messages(spark: SparkSession, feed: StreamConfig) -> StreamingQuery:
    """Write each message exactly once, to a date-partitioned archive or to quarantine."""
    return ingest.start_message_archive(feed.messages(spark), feed.table, feed.schedule)


def distinct_plays(spark: SparkSession, feed: StreamConfig) -> StreamingQuery:
    """Store each play once, deduplicating retries and replays in the topic."""
    table = ingest.open_distinct_plays(spark, feed.table)
    return ingest.start_distinct_plays(feed.messages(spark), table, feed.schedule)


def new_tracks(spark: SparkSession, feed: StreamConfig, catalog: str) -> StreamingQuery:
    """Add tracks to a copy of the catalog as soon as they are first played."""
    table = ingest.open_live_catalog(spark, feed.table)
    catalog_df = open_catalog(spark, catalog, feed.wire_names).read()
    return ingest.start_new_tracks(
        feed.messages(spark), table, feed.schedule, catalog_df
    )


def track_totals(
    spark: SparkSession, feed: StreamConfig, archive: str
) -> StreamingQuery:
    """Maintain all-time play counts per track."""
    table = totals.open_track_totals(spark, feed.table)
    history = read_history(spark, archive, ordered=False)
    return totals.start_track_totals(
        feed.messages(spark), table, feed.schedule, history
    )


def live_ratings(
    spark: SparkSession, feed: StreamConfig, archive: str
) -> StreamingQuery:
    """Maintain play counts for the rating matrix, so retraining does not have to recompute them."""
    table = totals.open_pair_totals(spark, feed.table)
    history = read_history(spark, archive, ordered=False)
    return totals.start_pair_totals(feed.messages(spark), table, feed.schedule, history)


def live_sessions(
    spark: SparkSession, feed: StreamConfig, gap: int = SESSION_GAP
) -> StreamingQuery:
    """Maintain each listener's sessions. ``--gap`` is the maximum inactivity within a session, in seconds."""
    table = listeners.open_sessions(spark, feed.table)
    return listeners.start_sessions(feed.messages(spark), table, feed.schedule, gap)


def last_played(
    spark: SparkSession, feed: StreamConfig, top: int = 5
) -> StreamingQuery:
    """Maintain a table of each listener's latest plays."""
    table = listeners.open_last_played(spark, feed.table)
    return listeners.start_last_played(feed.messages(spark), table, feed.schedule, top)


def live_recommendations(
    spark: SparkSession, feed: StreamConfig, archive: str, model: str, top: int = 10
) -> StreamingQuery:
    """Refresh listeners' latent factors and recommendations as plays arrive between training runs."""
    table = recommendations.open_live_recommendations(spark, feed.table)
    history = read_history(spark, archive, ordered=False)
    trained_model = load_model(spark, model)
    messages = feed.messages(spark)
    return recommendations.start_recommendation_refresh(
        messages, table, feed.schedule, history, trained_model, top
    )


def sync_playlists(
    spark: SparkSession, feed: StreamConfig, playlists: str
) -> StreamingQuery:
    """Keep a copy of the playlists in sync by applying commands from the source Parquet directory."""
    table = playlist_streams.open_synced_playlists(spark, feed.table)
    initial_df = open_playlists(spark, playlists, feed.wire_names).read()
    return playlist_streams.start_playlist_sync(
        _read_command_stream(spark, feed.source), table, feed.schedule, initial_df
    )


def adds_after_play(
    spark: SparkSession, feed: StreamConfig, commands: str, within_seconds: int = 600
) -> StreamingQuery:
    """Find playlist additions made shortly after the listener played the track."""
    table = playlist_streams.open_adds_after_play(spark, feed.table)
    messages = feed.messages(spark)
    command_stream = _read_command_stream(spark, commands)
    return playlist_streams.start_prompted_additions(
        messages, table, feed.schedule, command_stream, within_seconds
    )


def _read_command_stream(spark: SparkSession, path: str) -> DataFrame:
    return spark.readStream.schema(PLAYLIST_COMMAND).parquet(path)


COMMANDS = (
    live_counts,
    live_leaderboard,
    live_audience,
    surge_alerts,
    feed_health,
    archive_messages,
    distinct_plays,
    new_tracks,
    track_totals,
    live_ratings,
    live_sessions,
    last_played,
    live_recommendations,
    sync_playlists,
    adds_after_play,
)
