"""Tests for building the input tables of the document export."""

from playlytics.operators.playlists import apply_commands
from playlytics.plans import export, refresh
from playlytics.queries.serving import export_serving_documents
from playlytics.sources.play_files import read_history, read_lines
from playlytics.sources.snapshot import Snapshot


def test_plays_are_read_in_place_and_match_text_copy(spark, odd, monkeypatch):
    input_paths, snapshot = [], Snapshot(spark, odd)
    monkeypatch.setattr(
        refresh,
        "build_serving_tables",
        lambda _, archive, live, store: input_paths.extend([archive, live]),
    )
    monkeypatch.setattr(export, "export_serving_documents", lambda store, folder: None)
    export_serving_documents(spark, odd)

    assert input_paths == [snapshot.path("play_history"), snapshot.path("live_lines")]
    text_copies = snapshot.history_files(), snapshot.line_files("live_lines")
    for reader, *sources in zip((read_history, read_lines), input_paths, text_copies):
        table_rows, text_rows = [
            [row[1:] for row in sorted(reader(spark, source).collect())]
            for source in sources
        ]
        assert table_rows == text_rows


def test_apply_commands_does_not_recompute_playlist_union(
    spark, odd, as_if_large, capsys
):
    snapshot = Snapshot(spark, odd)
    apply_commands(
        snapshot.table("playlists"), snapshot.table("playlist_commands")
    ).explain()
    assert "Union" not in capsys.readouterr().out
