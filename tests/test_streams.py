"""Test streaming jobs with restarts, late data and replayed batches."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playlytics.operators.messages import decode_messages
from playlytics.plans.publishing import PublishReport, publish_live_plays
from playlytics.queries import live, serving
from playlytics.queries import sql_terms as terms
from playlytics.schemas import PLAY_MESSAGE, PLAYLIST_COMMAND
from playlytics.sources.batched import AppendTable
from playlytics.sources.snapshot import Snapshot
from playlytics.sources.topics import FolderTopic
from playlytics.streaming import ingest, listeners, live_counts, playlists, totals
from playlytics.streaming.runner import Schedule
from tests.builders import (
    command,
    make_message,
    table,
    collect_sorted_tuples,
    write_lines,
)
from tests.comparison import assert_matches_sql, open_database

MAX_LATENESS_ARGS = "--lateness", "1000 days"
LOOKUP_COMMANDS = "live-leaderboard", "adds-after-play"


@pytest.fixture
def run_in_parts(spark, odd, tmp_path, monkeypatch):
    """Provide a function that runs a streaming command with restarts and returns its output table path.

    Out-of-order records arrive in two batches with a restart between them. The last batch is then
    replayed to simulate a failure between the write and the checkpoint commit. Commands outside
    LOOKUP_COMMANDS fail if they read a stored table, since its size is not bounded by the batch size.
    """

    def run(name: str, *args: object, source: str = "play_messages") -> str:
        if name not in LOOKUP_COMMANDS:
            monkeypatch.delattr(AppendTable, "_stored")
        for part in range(2):
            for stream in ("play_messages", "playlist_commands"):
                records = pq.read_table(f"{odd}/{stream}.parquet")
                (tmp_path / stream).mkdir(exist_ok=True)
                pq.write_table(
                    records.take(list(range(part, len(records), 2))),
                    tmp_path / stream / f"{part}.parquet",
                )
            argv = (
                name,
                tmp_path / source,
                tmp_path / "table",
                tmp_path / "progress",
                *args,
                "--once",
            )
            command(spark, *argv)
        delete_last_commit(tmp_path / "progress")
        command(spark, *argv)
        monkeypatch.undo()
        return str(tmp_path / "table")

    return run


def delete_last_commit(checkpoint: Path) -> None:
    last_batch_id = max(
        int(entry.name) for entry in (checkpoint / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("line", "open_table", "statement"),
    [
        (
            ("live-counts", *MAX_LATENESS_ARGS),
            live_counts.open_live_counts,
            live.LIVE_TRACK_COUNTS_SQL,
        ),
        (
            ("live-leaderboard", *MAX_LATENESS_ARGS),
            live_counts.open_leaderboard,
            live.STREAM_WINDOW_TOP_TRACKS_SQL,
        ),
        (
            ("surge-alerts", *MAX_LATENESS_ARGS),
            live_counts.open_surge_alerts,
            live.STREAM_SURGE_ALERTS_SQL,
        ),
        (("feed-health",), ingest.open_feed_health, serving.STREAM_FEED_HEALTH_SQL),
        (("live-sessions",), listeners.open_sessions, serving.STREAM_SESSIONS_SQL),
    ],
    ids=["counts", "leaderboard", "alerts", "health", "sessions"],
)
def test_output_is_independent_of_batching(
    spark, odd, run_in_parts, line, open_table, statement
):
    assert_matches_sql(
        open_table(spark, run_in_parts(*line)).read(), open_database(odd), statement
    )


def test_window_audiences_merge_across_batches(spark, odd, run_in_parts):
    actual_df = live_counts.open_live_audience(
        spark, run_in_parts("live-audience", *MAX_LATENESS_ARGS)
    ).read()
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        live.approx_live_listeners(spark, odd)
    )


def test_older_play_does_not_overwrite_newer_play(spark, odd, run_in_parts):
    actual_df = (
        listeners.open_last_played(spark, run_in_parts("last-played"))
        .read()
        .drop("recent_times")
    )
    assert_matches_sql(actual_df, open_database(odd), serving.STREAM_LAST_PLAYED_SQL)


def test_deduplicates_plays_across_restarts(spark, odd, run_in_parts):
    actual_df = ingest.open_distinct_plays(spark, run_in_parts("distinct-plays")).read()
    expected_sql = (
        f"SELECT user_id, played_at, track_key FROM ({serving.STREAM_DEDUP_PLAYS_SQL})"
    )
    assert_matches_sql(
        actual_df.select("user_id", "played_at", "track_key"),
        open_database(odd),
        expected_sql,
    )


def test_archives_each_message_exactly_once(spark, odd, run_in_parts):
    path = run_in_parts("archive-messages")
    archive_df = ingest.read_message_archive(spark, path)
    summary_df = archive_df.select(
        "message_id", "status", "play_date", "user_id", "track_key"
    )
    assert_matches_sql(
        summary_df, open_database(odd), serving.STREAM_ARCHIVE_MESSAGES_SQL
    )

    assert (Path(path) / "shelf=archive" / "play_date=2009-05-15").is_dir()
    unreadable_sql = f"""
        SELECT message_id, msg_value FROM play_messages JOIN {terms.MESSAGES} USING (message_id) WHERE NOT readable"""
    unreadable_df = archive_df.filter("status = 'unreadable'").select(
        "message_id", "msg_value"
    )
    assert_matches_sql(unreadable_df, open_database(odd), unreadable_sql)


def test_new_track_uses_names_from_earliest_message(spark, odd, run_in_parts, tmp_path):
    Snapshot(spark, odd).catalog().write.parquet(str(tmp_path / "catalog"))
    actual_df = (
        ingest.open_live_catalog(
            spark, run_in_parts("new-tracks", tmp_path / "catalog")
        )
        .read()
        .drop("arrived_at")
    )
    expected_sql = (
        f"{serving.STREAM_NEW_TRACKS_SQL} UNION ALL BY NAME FROM {terms.STORED_CATALOG}"
    )
    assert_matches_sql(actual_df, open_database(odd), expected_sql)


def test_track_totals_are_idempotent_on_batch_replay(spark, odd, run_in_parts):
    actual_df = totals.open_track_totals(
        spark, run_in_parts("track-totals", f"{odd}/play_history.parquet")
    ).read()
    expected_sql = f"FROM ({serving.STREAM_ALL_TIME_TOTALS_SQL}) WHERE track_key <> ''"
    assert_matches_sql(
        actual_df.filter("track_key <> ''"), open_database(odd), expected_sql
    )


def test_ratings_are_idempotent_on_batch_replay(spark, odd, run_in_parts):
    pair_totals = totals.open_pair_totals(
        spark, run_in_parts("live-ratings", f"{odd}/play_history.parquet")
    )
    assert_matches_sql(
        totals.current_ratings(pair_totals),
        open_database(odd),
        serving.STREAM_RATINGS_UPSERT_SQL,
    )


def test_late_playlist_commands_are_applied_in_order(spark, odd, run_in_parts):
    path = run_in_parts(
        "sync-playlists", f"{odd}/playlists.parquet", source="playlist_commands"
    )
    actual_df = playlists.open_synced_playlists(spark, path).read()
    assert_matches_sql(actual_df, open_database(odd), serving.STREAM_PLAYLIST_SYNC_SQL)


def test_large_batch_reads_and_writes_only_affected_playlists(
    spark, tmp_path, monkeypatch
):
    initial_df = table(
        spark,
        "playlists",
        [{"playlist_id": f"p{i}", "tracks": ["a"]} for i in range(15_000)],
    )
    sink = playlists.open_synced_playlists(spark, f"{tmp_path}/table")

    def run_batch(*commands: tuple):
        rows = [
            dict(zip(("command_id", "op", "playlist_id", "track_key"), command))
            for command in commands
        ]
        table(spark, "playlist_commands", rows).write.mode("append").parquet(
            f"{tmp_path}/commands"
        )
        stream = spark.readStream.schema(PLAYLIST_COMMAND).parquet(
            f"{tmp_path}/commands"
        )
        query = playlists.start_playlist_sync(
            stream, sink, Schedule.once(f"{tmp_path}/progress"), initial_df
        )
        query.awaitTermination()
        return query.lastProgress

    monkeypatch.delattr(AppendTable, "_stored")
    run_batch(
        (1, "append", "p0", "b"),
        (4, "insert", "p0"),
        (5, "append", "p0", "c"),
        (7, "delete", "p1"),
    )
    appends = [(10 + i, "append", f"p{i}", "z") for i in range(10_001)]
    progress = run_batch((3, "delete", "p0"), (6, "insert", "p1"), *appends)
    monkeypatch.undo()

    assert (progress.numInputRows, progress.stateOperators[0].numRowsUpdated) == (
        10_003,
        10_001,
    )
    other_playlists = {
        f"p{i}": ["a", "z"] if i <= 10_000 else ["a"] for i in range(2, 15_000)
    }
    assert dict(collect_sorted_tuples(sink.read(), "playlist_id", "tracks")) == {
        "p0": ["c", "z"],
        **other_playlists,
    }


def test_late_play_updates_playlist_add_match(spark, odd, run_in_parts, tmp_path):
    sink = playlists.open_adds_after_play(
        spark, run_in_parts("adds-after-play", tmp_path / "playlist_commands")
    )
    assert_matches_sql(
        sink.read(), open_database(odd), serving.STREAM_ADDS_AFTER_PLAY_SQL
    )


def test_late_messages_update_only_open_windows_and_expired_state_is_evicted(
    spark, tmp_path
):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    sink = live_counts.open_live_counts(spark, f"{tmp_path}/counts")

    def run_batch(checkpoint: str, **times_by_track: list[str]):
        events = [
            (key, f"2025-03-10T{time}Z")
            for key in times_by_track
            for time in times_by_track[key]
        ]
        topic.deliver(
            table(
                spark,
                "play_messages",
                [make_message(0, track_key=key, sent_at=time) for key, time in events],
            )
        )
        schedule = Schedule.once(f"{tmp_path}/{checkpoint}")
        query = live_counts.start_live_counts(
            decode_messages(topic.subscribe()), sink, schedule
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    run_batch("progress", a=["10:00:10", "10:00:50"], b=["10:04:00"])
    rows_in_state = run_batch("progress", a=["10:00:30", "09:50:00", "soon"])

    plays_by_window = {
        row.window_start[11:16]: row.plays
        for row in sink.read().filter("track_key = 'a'").collect()
    }
    assert plays_by_window == {
        "09:56": 2,
        "09:57": 2,
        "09:58": 2,
        "09:59": 3,
        "10:00": 3,
    }
    assert rows_in_state == 2 + 5

    command(
        spark,
        "check-live-counts",
        tmp_path / "topic",
        tmp_path / "counts",
        "--output",
        tmp_path / "drift",
    )
    assert (
        sum(
            row.missing_plays
            for row in spark.read.parquet(f"{tmp_path}/drift").collect()
        )
        == 3 + 5
    )
    with pytest.raises(ValueError, match="another checkpoint"):
        run_batch("fresh start", a=["10:05:00"])


def test_published_plays_round_trip_in_line_order(spark, tmp_path):
    plays = [
        [f"u{i % 2}", f"time {9 - i}", "a1", ' "É\\ ', "t1", "", "🦋"] for i in range(6)
    ]
    path = write_lines(tmp_path / "live", [*plays, "too short"])
    topic = FolderTopic(spark, f"{tmp_path}/topic")

    assert publish_live_plays(spark, path, topic) == PublishReport(6)
    assert publish_live_plays(spark, path, topic, limit=2) == PublishReport(2)

    records = decode_messages(topic.read()).orderBy("message_id").collect()
    assert [
        [row.user_id, row.played_at, row.artist_name, row.track_name, row.track_key]
        for row in records
    ] == [
        [user, time, artist, title, key]
        for user, time, _, artist, _, title, key in plays + plays[:2]
    ]
    for record in records:
        assert (
            record.msg_key.decode() == record.user_id and record.send_time is not None
        )
        assert (
            list(json.loads(record.msg_value)) == PLAY_MESSAGE.names
            and "🦋".encode() in record.msg_value
        )


def test_publishes_every_well_formed_live_line(spark, odd):
    expected_sql = f"""
        SELECT f[1] AS msg_key, f[1] AS user_id, f[2] AS played_at, f[4] AS artist_name, f[6] AS track_name,
               f[7] AS track_key
        FROM {terms.LIVE_FIELDS} WHERE len(f) = 7"""
    assert_matches_sql(
        live.publish_live_plays(spark, odd).drop("sent_at"),
        open_database(odd),
        expected_sql,
    )
