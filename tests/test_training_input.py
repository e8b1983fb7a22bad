"""Tests for shuffle volume and file compression when reading the play archive for training."""

import random
from pathlib import Path
from urllib.parse import urlparse

from playlytics.operators.taste import ModelSettings
from playlytics.plans.recommendations import TrainingReport, recommend_tracks
from playlytics.sources.play_files import read_history
from playlytics.sources.snapshot import Snapshot
from playlytics.sources.tables import scratch_table
from tests.builders import write_lines
from tests.traffic import measure_shuffle_bytes


def test_track_names_are_not_shuffled_per_user(spark, tmp_path):
    # Use random titles so that compression cannot hide their shuffle cost.
    titles = [random.Random(track).randbytes(5000).hex() for track in range(20)]
    user_track_pairs = [
        (user, track)
        for user in range(100)
        for track in range(20)
        if track != user % 20
    ]
    lines = [
        [f"u{user}", "", "", "a", "", titles[track], f"a||{track}"]
        for user, track in user_track_pairs
    ]
    archive_path = write_lines(tmp_path / "archive", lines)
    table = scratch_table(spark)

    settings = ModelSettings(rank=2, iterations=1)
    report, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: recommend_tracks(spark, archive_path, table, settings)
    )

    assert report == TrainingReport(len(user_track_pairs), 100, 20)
    actual = {
        row.user_id: [entry.track_name for entry in row.recommendations]
        for row in table.read().collect()
    }
    assert actual == {f"u{user}": [titles[user % 20]] for user in range(100)}
    assert shuffle_bytes < Path(archive_path).stat().st_size / 3


def test_compression_preserves_plays_and_order(spark, odd):
    def round_trip_history(compression: str | None) -> tuple[list[tuple], int]:
        history_path = Snapshot(spark, odd).history_files(compression=compression)
        size_bytes = sum(
            part.stat().st_size
            for part in Path(urlparse(str(history_path)).path).glob("part-*")
        )
        return [
            row[1:]
            for row in read_history(spark, history_path).orderBy("seq").collect()
        ], size_bytes

    (plain_rows, plain_size), (gzip_rows, gzip_size) = round_trip_history(
        None
    ), round_trip_history("gzip")
    assert gzip_rows == plain_rows and gzip_size < plain_size / 2
