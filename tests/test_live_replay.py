"""Tests for replaying the live slice into the running live counts stream."""

import time

import pytest
from pyspark.sql import functions as F

from playlytics.operators.messages import decode_messages
from playlytics.plans.live_replay import ReplaySettings, ReplayReport, replay_live_slice
from playlytics.sources.topics import FolderTopic, KafkaTopic
from playlytics.streaming.live_counts import open_live_counts
from tests.builders import command, collect_sorted_tuples, write_lines

START_TIME = "2025-03-10T18:00:00Z"


@pytest.fixture
def live(tmp_path) -> str:
    """Write a live slice with one malformed line and three plays, the last with an empty track key."""
    play = ["ann", "no time", "", "Moth", "", "Lamp"]
    return write_lines(
        tmp_path / "live", [[*play, "k"], "cut", [*play, "k"], [*play, ""]]
    )


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def counts(spark, tmp_path):
    return open_live_counts(spark, str(tmp_path / "counts"))


@pytest.fixture
def replay(spark, live, topic, counts, tmp_path):
    return lambda settings: replay_live_slice(
        spark, live, topic, counts, str(tmp_path / "checkpoint"), settings
    )


@pytest.mark.parametrize("wave_size", [1, 1000])
def test_counts_are_independent_of_batch_size(
    spark, live, topic, counts, tmp_path, wave_size
):
    replay_args = (
        "--start",
        "2025-03-10T18:10:00Z",
        "--rate",
        1 / 256,
        "--wave-size",
        wave_size,
    )
    command(
        spark,
        "replay",
        live,
        topic.path,
        counts.path,
        tmp_path / "checkpoint",
        *replay_args
    )
    send_times = [
        row.sent_at[11:19]
        for row in decode_messages(topic.read()).orderBy("message_id").collect()
    ]
    assert send_times == ["18:10:00", "18:14:16", "18:18:32"]
    actual = {
        (int(row.window_start[14:16]), row.track_key): row.plays
        for row in counts.read().collect()
    }
    expected_keyed_counts = {
        (minute, "k"): 2 if minute == 10 else 1 for minute in range(6, 15)
    }
    assert actual == expected_keyed_counts | {
        (minute, ""): 1 for minute in range(14, 19)
    }


def test_replay_defaults_to_wall_clock_time_and_publishes_to_active_stream(
    spark, replay, topic, monkeypatch
):
    real_publish = FolderTopic.publish
    active_stream_counts = []
    started_at = int(time.time())

    def publish_with_delay(*args):
        active_stream_counts.append(len(spark.streams.active))
        time.sleep(1)
        return real_publish(*args)

    monkeypatch.setattr(FolderTopic, "publish", publish_with_delay)
    assert replay(ReplaySettings(wave_size=2)) == ReplayReport(3, 3)
    assert active_stream_counts == [1, 1] and not spark.streams.active
    epoch_seconds = F.unix_seconds("send_time")
    first_sent_at, last_sent_at = (
        decode_messages(topic.read())
        .agg(F.min(epoch_seconds), F.max(epoch_seconds))
        .first()
    )
    assert started_at <= first_sent_at < last_sent_at <= time.time()


def test_later_replay_adds_to_counts_and_earlier_replay_is_rejected(replay, topic):
    assert (
        replay(ReplaySettings(START_TIME))
        == replay(ReplaySettings("2025-03-10T19:00:00Z"))
        == ReplayReport(3, 3)
    )
    with pytest.raises(ValueError, match="closed"):
        replay(ReplaySettings(START_TIME))
    assert topic.read().count() == 6


def test_replay_fails_if_messages_are_lost(replay, monkeypatch):
    monkeypatch.setattr(FolderTopic, "publish", lambda *args: 0)
    with pytest.raises(RuntimeError, match="3 messages were sent"):
        replay(ReplaySettings(START_TIME))


def test_kafka_batch_size_is_capped_by_allowed_lateness(spark, topic):
    settings = ReplaySettings(START_TIME, rate=20, wave_size=5000)
    assert (
        settings.wave_for(KafkaTopic(spark, "broker:9092", "plays")),
        settings.wave_for(topic),
    ) == (1200, 5000)
