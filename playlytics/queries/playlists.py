"""Playlist queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.operators import playlists
from playlytics.plans import playlists as jobs
from playlytics.plans.recommendations import recommend_tracks
from playlytics.queries import sql_terms as terms
from playlytics.sources.snapshot import Snapshot
from playlytics.sources.tables import ParquetTable, scratch_table

_STORED = f"(SELECT * REPLACE ({terms.utc('created_at')} AS created_at) FROM playlists)"

_CHANGES = f"""(
    SELECT DISTINCT * EXCLUDE (issued_at), {terms.utc('issued_at')} AS created_at FROM playlist_commands
    WHERE playlist_id IS NOT NULL AND (op IN ('insert', 'delete') OR op = 'append' AND track_key IS NOT NULL))"""

# Stored playlists followed by changes in command order. `life` is a playlist's generation: its count of prior deletes.
_EVENTS = f"""(
    SELECT *, count(*) FILTER (op = 'insert') OVER (PARTITION BY playlist_id, life ORDER BY command_id NULLS FIRST
                                                    ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) > 0 AS existed
    FROM (SELECT *, count(*) FILTER (op = 'delete') OVER (PARTITION BY playlist_id ORDER BY command_id NULLS FIRST
                                                          ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS life
          FROM (SELECT * FROM {_CHANGES} UNION ALL BY NAME SELECT 'insert' AS op, * FROM {_STORED})))"""


def apply_playlist_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the insert, append and delete commands and return the resulting playlists."""
    snapshot = Snapshot(spark, data_dir)
    target = scratch_table(spark)
    source = ParquetTable(spark, snapshot.path("playlists"))
    jobs.apply_playlist_commands(source, snapshot.table("playlist_commands"), target)
    return target.read()


APPLY_PLAYLIST_COMMANDS_SQL = f"""
WITH events AS {_EVENTS},
     appended AS (SELECT playlist_id, life, list(track_key ORDER BY command_id) AS added
                  FROM events WHERE op = 'append' AND existed GROUP BY 1, 2)
SELECT playlist_id, user_id, playlist_name, coalesce(tracks, []) || coalesce(added, []) AS tracks, created_at
FROM events LEFT JOIN appended USING (playlist_id, life)
ANTI JOIN (SELECT * FROM events WHERE op = 'delete') USING (playlist_id, life)
WHERE op = 'insert' AND NOT existed
"""


def playlist_command_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each write command was applied, was a duplicate, targeted a missing playlist or was invalid."""
    return playlists.command_outcomes(*_playlists_and_commands(spark, data_dir))


PLAYLIST_COMMAND_OUTCOMES_SQL = f"""
WITH judged AS (
    SELECT *, CASE WHEN op = 'insert' THEN if(existed, 'duplicate', 'inserted') WHEN NOT existed THEN 'missing'
                   WHEN op = 'append' THEN 'appended' ELSE 'deleted' END AS outcome,
           CASE outcome WHEN 'inserted' THEN coalesce(len(tracks), 0) WHEN 'appended' THEN 1 END AS growth
    FROM {_EVENTS}),
counted AS (
    SELECT command_id, outcome,
           if(growth IS NULL, NULL, sum(growth) OVER (PARTITION BY playlist_id, life ORDER BY command_id NULLS FIRST))
               AS track_count
    FROM judged)
SELECT DISTINCT command_id, playlist_id, coalesce(outcome, 'invalid') AS outcome, track_count::BIGINT AS track_count
FROM playlist_commands LEFT JOIN counted USING (command_id) WHERE op IS DISTINCT FROM 'find'
"""


def insert_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the insert commands to the playlists, as in a bulk load."""
    return playlists.insert_playlists(*_playlists_and_commands(spark, data_dir))


INSERT_PLAYLISTS_SQL = f"""
SELECT playlist_id, user_id, playlist_name, tracks, created_at FROM {_EVENTS} WHERE op = 'insert'
QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY command_id NULLS FIRST) = 1
"""


def append_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the append commands to the playlists."""
    playlists_df, commands_df = _playlists_and_commands(spark, data_dir)
    return playlists.append_tracks(
        playlists_df, playlists.distinct_appends(commands_df)
    )


APPEND_TRACKS_SQL = f"""
SELECT playlist_id, user_id, playlist_name, coalesce(tracks, []) || coalesce(added, []) AS tracks, created_at
FROM {_STORED}
LEFT JOIN (SELECT playlist_id, list(track_key ORDER BY command_id) AS added
           FROM {_CHANGES} WHERE op = 'append' GROUP BY 1) USING (playlist_id)
"""


def delete_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the delete commands to the playlists, as in a purge."""
    playlists_df, commands_df = _playlists_and_commands(spark, data_dir)
    return playlists.delete_playlists(
        playlists_df, commands_df.filter(F.col("op") == "delete")
    )


DELETE_PLAYLISTS_SQL = f"""
SELECT * FROM {_STORED} ANTI JOIN (SELECT * FROM playlist_commands WHERE op = 'delete') USING (playlist_id)
"""


def find_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playlists matching each find command, by playlist ID or owner."""
    return playlists.find_playlists(*_playlists_and_commands(spark, data_dir))


FIND_PLAYLISTS_SQL = f"""
WITH finds AS (SELECT DISTINCT command_id, playlist_id, user_id FROM playlist_commands WHERE op = 'find')
SELECT command_id, p.* FROM finds JOIN {_STORED} AS p ON p.playlist_id = finds.playlist_id
UNION ALL
SELECT command_id, p.* FROM finds JOIN {_STORED} AS p ON p.user_id = finds.user_id WHERE finds.playlist_id IS NULL
"""


def resolve_playlist_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each playlist entry with catalog names and the owner's play count for that track."""
    snapshot = Snapshot(spark, data_dir)
    return playlists.resolve_tracks(
        snapshot.table("playlists"), snapshot.catalog(), snapshot.history()
    )


RESOLVE_PLAYLIST_TRACKS_SQL = f"""
SELECT playlist_id, ordinal, entries.track_key, listed.track_key IS NOT NULL AS in_catalog,
       artist_name, track_name, coalesce(plays, 0) AS owner_plays
FROM (SELECT playlist_id, user_id, generate_subscripts(tracks, 1)::INT AS ordinal, unnest(tracks) AS track_key
      FROM playlists) AS entries
LEFT JOIN (SELECT user_id, track_key, count(*) AS plays FROM play_history GROUP BY 1, 2) USING (user_id, track_key)
LEFT JOIN {terms.STORED_CATALOG} AS listed ON listed.track_key = entries.track_key
"""


def extend_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend each playlist with its owner's top recommended track that it does not already contain."""
    snapshot = Snapshot(spark, data_dir)
    recommendations = scratch_table(spark)
    target = scratch_table(spark)
    recommend_tracks(spark, snapshot.path("play_history"), recommendations)
    jobs.extend_playlists(
        ParquetTable(spark, snapshot.path("playlists")), recommendations, target
    )
    return target.read().select(
        "playlist_id", "user_id", "length_before", "added_key", "tracks"
    )


def _playlists_and_commands(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    snapshot = Snapshot(spark, data_dir)
    return snapshot.table("playlists"), snapshot.table("playlist_commands")
