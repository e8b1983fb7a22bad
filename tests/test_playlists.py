"""Tests comparing bulk playlist updates with a sequential replay of the commands."""

import random

import pytest

from playlytics.operators.playlists import (
    apply_commands,
    command_outcomes,
    extend_playlists,
)
from playlytics.plans.playlists import apply_playlist_commands
from playlytics.sources.tables import ParquetTable
from tests.builders import make_df, table, collect_sorted_tuples
from tests.odd_snapshot import generate_edge_case_commands

STORED_PLAYLISTS = [
    {"playlist_id": "p0", "user_id": "u1", "tracks": ["a", None, "a"]},
    {"playlist_id": "p1", "user_id": "u1", "tracks": None},
    {"playlist_id": "untouched", "user_id": None, "tracks": []},
]


def replay(commands: list[dict]) -> tuple[dict, dict]:
    """Apply commands in order; return the final playlists and each command's outcome and resulting track count."""
    playlists = {
        row["playlist_id"]: list(row["tracks"] or []) for row in STORED_PLAYLISTS
    }
    outcomes = {}
    for command_id, command in sorted(
        {command["command_id"]: command for command in commands}.items()
    ):
        op = command["op"]
        playlist_id = command["playlist_id"]
        if op == "find":
            continue
        if (
            op not in ("insert", "append", "delete")
            or not playlist_id
            or (op == "append" and not command["track_key"])
        ):
            outcomes[command_id] = "invalid", None
        elif op == "insert" and playlist_id in playlists:
            outcomes[command_id] = "duplicate", None
        elif op == "insert":
            playlists[playlist_id] = list(command["tracks"] or [])
            outcomes[command_id] = "inserted", len(playlists[playlist_id])
        elif playlist_id not in playlists:
            outcomes[command_id] = "missing", None
        elif op == "append":
            playlists[playlist_id].append(command["track_key"])
            outcomes[command_id] = "appended", len(playlists[playlist_id])
        else:
            del playlists[playlist_id]
            outcomes[command_id] = "deleted", None
    return playlists, outcomes


def test_bulk_updates_match_sequential_replay(spark, as_if_large):
    commands = generate_edge_case_commands(random.Random(4))
    expected_playlists, expected_outcomes = replay(commands)
    inputs = table(spark, "playlists", STORED_PLAYLISTS), table(
        spark, "playlist_commands", commands
    )

    assert collect_sorted_tuples(
        apply_commands(*inputs), "playlist_id", "tracks"
    ) == sorted(expected_playlists.items(), key=repr)
    outcomes = collect_sorted_tuples(
        command_outcomes(*inputs), "command_id", "outcome", "track_count"
    )
    assert outcomes == sorted(
        ((command_id, *outcome) for command_id, outcome in expected_outcomes.items()),
        key=repr,
    )


def test_apply_playlist_commands_is_idempotent(spark, tmp_path):
    source = ParquetTable(spark, f"{tmp_path}/before")
    target = ParquetTable(spark, f"{tmp_path}/after")
    source.replace(table(spark, "playlists", STORED_PLAYLISTS[1:2]))
    append_command = {
        "command_id": 1,
        "op": "append",
        "playlist_id": "p1",
        "track_key": "b",
    }
    commands_df = table(spark, "playlist_commands", [append_command, append_command])
    for _ in range(2):
        apply_playlist_commands(source, commands_df, target)

    assert collect_sorted_tuples(target.read(), "tracks") == [(["b"],)]
    with pytest.raises(ValueError, match="another table"):
        apply_playlist_commands(
            source, commands_df, ParquetTable(spark, f"{tmp_path}/./before/")
        )


def test_extend_playlists_appends_top_recommendation_not_already_present(spark):
    full_playlist = {"playlist_id": "p2", "user_id": "u1", "tracks": ["z", "a", "b"]}
    recommendations_df = make_df(
        spark, user_id=["u1"], recommendations=[[{"track_key": key} for key in "azb"]]
    )
    extended_df = extend_playlists(
        table(spark, "playlists", [*STORED_PLAYLISTS, full_playlist]),
        recommendations_df,
    )
    assert collect_sorted_tuples(
        extended_df, "playlist_id", "length_before", "added_key", "tracks"
    ) == [
        ("p0", 3, "z", ["a", None, "a", "z"]),
        ("p1", 0, "a", ["a"]),
        ("p2", 3, None, ["z", "a", "b"]),
        ("untouched", 0, None, []),
    ]
