"""Queries for store-wide jobs and for streaming tables, which are read after the backlog has been processed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.operators.recommend import unnest_recommendations
from playlytics.plans import erasure, export, refresh
from playlytics.plans.recommendations import train_temporary_model
from playlytics.queries import sql_terms as terms
from playlytics.queries.catalog import BUILD_CATALOG_SQL
from playlytics.queries.charts import HISTORY_STATS_SQL
from playlytics.queries.live import LIVE_TRACK_COUNTS_SQL
from playlytics.queries.logs import ARCHIVE_HISTORY_SQL
from playlytics.queries.playlists import APPLY_PLAYLIST_COMMANDS_SQL
from playlytics.sources.snapshot import Snapshot
from playlytics.streaming import ingest, listeners, playlists, recommendations, totals
from playlytics.streaming.runner import run_backlog
from playlytics.workspace import scratch_folder

SHARED_ACCOUNT = "listener_00000000"


def refresh_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch and live jobs against one serving store and return each table's row count."""
    return refresh.refresh_serving_tables(
        Snapshot(spark, data_dir), refresh.ServingStore(spark, scratch_folder(spark))
    )


REFRESH_SERVING_TABLES_SQL = f"""
SELECT 'archive' AS table_name, line_count AS row_count FROM ({ARCHIVE_HISTORY_SQL})
UNION ALL SELECT 'catalog', count(*) FROM ({BUILD_CATALOG_SQL})
UNION ALL SELECT 'playlists', count(*) FROM ({APPLY_PLAYLIST_COMMANDS_SQL})
UNION ALL SELECT 'history_stats', count(*) FROM ({HISTORY_STATS_SQL})
UNION ALL SELECT 'live_counts', count(*) FROM ({LIVE_TRACK_COUNTS_SQL})
UNION ALL SELECT 'recommendations', count(*)
FROM (SELECT user_id FROM {terms.RATED_PAIRS} GROUP BY 1
      HAVING count(*) < (SELECT count(DISTINCT track_key) FROM {terms.RATED_PAIRS}))
"""


def export_serving_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all five serving tables as JSON documents with application field names, then read the export back."""
    snapshot = Snapshot(spark, data_dir)
    store = refresh.ServingStore(spark, scratch_folder(spark))
    refresh.build_serving_tables(
        snapshot, snapshot.path("play_history"), snapshot.path("live_lines"), store
    )
    return export.export_serving_documents(store, scratch_folder(spark))


def erase_listeners(
    spark: SparkSession, data_dir: str, user_ids: Sequence[str] = (SHARED_ACCOUNT,)
) -> DataFrame:
    """Copy the six tables containing user data, excluding ``user_ids``, and count the removed and retained rows."""
    return erasure.erase_listeners(
        Snapshot(spark, data_dir), Snapshot(spark, scratch_folder(spark)), user_ids
    )


_IS_ERASED_LINE = f"""if(contains(line, chr(9)), split_part(line, chr(9), 1) = '{SHARED_ACCOUNT}',
                         contains(line, '{SHARED_ACCOUNT}'))"""

ERASE_LISTENERS_SQL = f"""
WITH marked(table_name, id, erased) AS (
    SELECT 'raw_log', line_no, {_IS_ERASED_LINE} FROM raw_log
    UNION ALL SELECT 'play_history', seq, user_id = '{SHARED_ACCOUNT}' FROM play_history
    UNION ALL SELECT 'live_lines', line_no, {_IS_ERASED_LINE} FROM live_lines
    UNION ALL SELECT 'play_messages', message_id, msg_key = encode('{SHARED_ACCOUNT}') OR if(
        readable, user_id = '{SHARED_ACCOUNT}', regexp_matches(hex(msg_value), '^(..)*' || hex('{SHARED_ACCOUNT}')))
    FROM play_messages JOIN {terms.MESSAGES} USING (message_id)
    UNION ALL SELECT 'playlists', 0, user_id = '{SHARED_ACCOUNT}' FROM playlists
    UNION ALL SELECT 'playlist_commands', command_id, user_id = '{SHARED_ACCOUNT}' FROM playlist_commands)
SELECT table_name, count(id) FILTER (erased) AS rows_removed, count(id) FILTER (erased IS NOT TRUE) AS rows_kept,
       if(table_name = 'playlists', NULL, coalesce(sum(id) FILTER (erased IS NOT TRUE), 0))::DECIMAL(38, 0)
       AS kept_id_sum
FROM (SELECT unnest(['raw_log', 'play_history', 'live_lines', 'play_messages', 'playlists', 'playlist_commands'])
             AS table_name)
LEFT JOIN marked USING (table_name) GROUP BY 1
"""


def stream_all_time_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time play counts per track, combining historical and streamed plays."""
    snapshot = Snapshot(spark, data_dir)
    table = totals.open_track_totals(spark, scratch_folder(spark))
    run_backlog(
        totals.start_track_totals, snapshot.message_stream(), table, snapshot.history()
    )
    return table.read()


STREAM_ALL_TIME_TOTALS_SQL = f"""
SELECT track_key, count(seq) AS history_plays, count(message_id) AS stream_plays, count(*) AS plays
FROM (SELECT * FROM play_history UNION ALL BY NAME SELECT * FROM {terms.MESSAGES})
WHERE track_key IS NOT NULL GROUP BY 1
"""


def stream_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the rating matrix incrementally from the stream, without re-aggregating the history."""
    snapshot = Snapshot(spark, data_dir)
    table = totals.open_pair_totals(spark, scratch_folder(spark))
    run_backlog(
        totals.start_pair_totals, snapshot.message_stream(), table, snapshot.history()
    )
    return totals.current_ratings(table)


STREAM_RATINGS_UPSERT_SQL = f"""
SELECT user_id, track_key, count(*) AS plays, ln(1 + count(*)) AS rating
FROM (SELECT * FROM play_history UNION ALL BY NAME SELECT * FROM {terms.MESSAGES})
WHERE user_id <> '' AND track_key <> '' GROUP BY 1, 2 QUALIFY count(*) OVER (PARTITION BY track_key) >= 2
"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute volume, error and latency metrics for the topic."""
    table = ingest.open_feed_health(spark, scratch_folder(spark))
    run_backlog(
        ingest.start_feed_health, Snapshot(spark, data_dir).message_stream(), table
    )
    return table.read()


STREAM_FEED_HEALTH_SQL = f"""
SELECT strftime(date_trunc('minute', arrived), {terms.TIME_FORMAT}) AS minute_start, count(*) AS messages,
       count(*) FILTER (NOT readable) AS unreadable, count(*) FILTER (readable AND send_time IS NULL) AS bad_time,
       count(*) FILTER (delay > 60000) AS late, max(delay) AS max_delay_ms
FROM (SELECT *, epoch_ms(date_trunc('millisecond', arrived)) - epoch_ms(send_time) AS delay FROM {terms.MESSAGES})
GROUP BY 1
"""


def stream_archive_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive messages by play date and return each one's status: archived, or the reason it was quarantined."""
    path = scratch_folder(spark)
    run_backlog(
        ingest.start_message_archive, Snapshot(spark, data_dir).message_stream(), path
    )
    return ingest.read_message_archive(spark, path).select(
        "message_id", "status", "play_date", "user_id", "track_key"
    )


STREAM_ARCHIVE_MESSAGES_SQL = f"""
SELECT message_id,
       CASE WHEN NOT readable THEN 'unreadable' WHEN coalesce(user_id, '') = '' THEN 'no_user'
            WHEN coalesce(track_key, '') = '' THEN 'no_key' WHEN t IS NULL THEN 'bad_time' ELSE 'archived' END
           AS status,
       if(status = 'archived', t::DATE, NULL) AS play_date, if(status = 'archived', user_id, NULL) AS user_id,
       if(status = 'archived', track_key, NULL) AS track_key
FROM (SELECT *, {terms.valid_time('played_at')} AS t FROM {terms.MESSAGES})
"""


def stream_dedup_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed plays so that each is stored once despite retries and replays."""
    table = ingest.open_distinct_plays(spark, scratch_folder(spark))
    run_backlog(
        ingest.start_distinct_plays, Snapshot(spark, data_dir).message_stream(), table
    )
    return table.read()


STREAM_DEDUP_PLAYS_SQL = f"""
SELECT user_id, played_at, track_key, message_id, sent_at, artist_name, track_name FROM {terms.MESSAGES}
WHERE user_id IS NOT NULL AND played_at IS NOT NULL AND track_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, played_at, track_key ORDER BY message_id) = 1
"""


def stream_new_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks that the stream adds to the stored catalog."""
    snapshot = Snapshot(spark, data_dir)
    table = ingest.open_live_catalog(spark, scratch_folder(spark))
    run_backlog(
        ingest.start_new_tracks, snapshot.message_stream(), table, snapshot.catalog()
    )
    return table.read().filter(F.isnotnull("message_id")).drop("arrived_at")


STREAM_NEW_TRACKS_SQL = f"""
SELECT track_key, artist_name, track_name, message_id
FROM {terms.MESSAGES} ANTI JOIN {terms.STORED_CATALOG} USING (track_key) WHERE {terms.HAS_DISPLAY_NAMES}
QUALIFY row_number() OVER (PARTITION BY track_key ORDER BY arrived, message_id) = 1
"""


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed plays and return all sessions, including open ones."""
    table = listeners.open_sessions(spark, scratch_folder(spark))
    run_backlog(
        listeners.start_sessions, Snapshot(spark, data_dir).message_stream(), table
    )
    return table.read()


_TIMED_MESSAGES = (
    f"(SELECT *, {terms.valid_time('played_at')} AS t FROM {terms.MESSAGES})"
)

STREAM_SESSIONS_SQL = f"""
SELECT user_id, min(played_at) AS started_at, max(played_at) AS ended_at, count(*) AS plays
FROM {terms.numbered_sessions(_TIMED_MESSAGES)} GROUP BY user_id, session_no
"""


def stream_last_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's five most recent plays."""
    table = listeners.open_last_played(spark, scratch_folder(spark))
    run_backlog(
        listeners.start_last_played, Snapshot(spark, data_dir).message_stream(), table
    )
    return table.read().drop("recent_times")


STREAM_LAST_PLAYED_SQL = f"""
SELECT user_id, max(played_at) AS last_played_at,
       list(track_key ORDER BY played_at DESC, track_key)[:5] AS recent_tracks
FROM (SELECT DISTINCT user_id, played_at, track_key FROM {_TIMED_MESSAGES}
      WHERE user_id IS NOT NULL AND track_key IS NOT NULL AND t IS NOT NULL)
GROUP BY 1
"""


def stream_playlist_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the command stream to the playlists and return their current state."""
    snapshot = Snapshot(spark, data_dir)
    table = playlists.open_synced_playlists(spark, scratch_folder(spark))
    run_backlog(
        playlists.start_playlist_sync,
        snapshot.stream("playlist_commands"),
        table,
        snapshot.table("playlists"),
    )
    return table.read()


STREAM_PLAYLIST_SYNC_SQL = APPLY_PLAYLIST_COMMANDS_SQL


def stream_adds_after_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playlist additions made within 10 minutes after the user played the track."""
    snapshot = Snapshot(spark, data_dir)
    table = playlists.open_adds_after_play(spark, scratch_folder(spark))
    commands_df = snapshot.stream("playlist_commands")
    run_backlog(
        playlists.start_prompted_additions,
        snapshot.message_stream(),
        table,
        commands_df,
    )
    return table.read()


STREAM_ADDS_AFTER_PLAY_SQL = f"""
SELECT command_id, message_id, user_id, track_key, playlist_id,
       (epoch_us(issued_at) - epoch_us(send_time)) // 1000000 AS delay_seconds
FROM playlist_commands JOIN {terms.MESSAGES} USING (user_id, track_key)
WHERE op = 'append' AND epoch_us(issued_at) - epoch_us(send_time) BETWEEN 0 AND 600000000
QUALIFY row_number() OVER (PARTITION BY command_id ORDER BY send_time DESC, message_id) = 1
"""


def stream_recommendation_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all users' recommendations, refreshed for users with streamed plays since training."""
    snapshot = Snapshot(spark, data_dir)
    history_df = snapshot.history()
    _, model = train_temporary_model(history_df)
    table = recommendations.open_live_recommendations(spark, scratch_folder(spark))
    run_backlog(
        recommendations.start_recommendation_refresh,
        snapshot.message_stream(),
        table,
        history_df,
        model,
    )
    return unnest_recommendations(table.read().drop("factors"))
