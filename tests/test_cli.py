"""End-to-end CLI tests, from raw log to serving tables. The streaming tests cover the stream commands."""

import subprocess
import sys
from pathlib import Path

import pytest

from playlytics.cli import batch, build_parser, streams
from playlytics.queries.serving import REFRESH_SERVING_TABLES_SQL
from playlytics.streaming.recommendations import open_live_recommendations
from tests.builders import (
    command,
    read_output_lines,
    collect_sorted_tuples,
    write_lines,
)
from tests.comparison import assert_matches_sql, open_database

COMMAND_NAMES = [
    function.__name__.replace("_", "-")
    for function in (*batch.COMMANDS, *streams.COMMANDS)
]


def test_package_runs_as_module():
    stdout = subprocess.check_output(
        [sys.executable, "-m", "playlytics", "--help"], cwd=Path(__file__).parents[1]
    )
    assert all(name in stdout.decode() for name in COMMAND_NAMES)


@pytest.mark.parametrize("name", COMMAND_NAMES)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    assert f"usage: playlytics {name}" in capsys.readouterr().out


def test_unknown_query_error_lists_available_queries(spark, odd):
    with pytest.raises(ValueError, match="top_tracks"):
        command(spark, "query", "top_of_the_pops", odd)


def test_pipeline_builds_serving_tables_from_raw_log(spark, tmp_path, capsys):
    user_tracks = {"u1": "ab", "u2": "abc", "u3": "bc"}
    log = [
        [user, "2009-04-01T10:00:00Z", "", "Moth", "", title]
        for user in user_tracks
        for title in user_tracks[user]
    ]
    log += [
        [user, "2009-05-01T10:00:00Z", "", "Moth", "", title]
        for user, title in (("u1", "c"), ("new", "a"))
    ]
    write_lines(tmp_path / "log", log)

    def run_cli(command_line: str) -> None:
        command(spark, *command_line.replace("~", str(tmp_path)).split())

    def read_table(name: str):
        return spark.read.parquet(str(tmp_path / name))

    run_cli("prepare-cohort ~/log ~/history ~/live --min-plays 1")
    run_cli("load-archive ~/history ~/archive --output ~/receipt")
    assert read_output_lines(tmp_path / "archive") == read_output_lines(
        tmp_path / "history"
    )
    assert read_table("receipt").first().line_count == 7

    run_cli("top-listeners ~/archive MOTH --top 1")
    assert "|1   |u2     |3    |" in capsys.readouterr().out

    run_cli("build-catalog ~/archive ~/catalog --live ~/live")
    assert collect_sorted_tuples(read_table("catalog"), "track_key") == [
        ("moth||a",),
        ("moth||b",),
        ("moth||c",),
    ]

    run_cli("train ~/archive ~/model --rank 2 --iterations 2")
    run_cli("recommend-newcomers ~/model ~/live ~/newcomers --output ~/welcome")
    assert collect_sorted_tuples(read_table("welcome"), "user_id", "track_key") == [
        ("new", "moth||b"),
        ("new", "moth||c"),
    ]

    run_cli('publish ~/live ~/topic --wire-names {"track_key":"song"}')
    run_cli(
        'live-recommendations ~/topic ~/lists ~/progress ~/archive ~/model --once --wire-names {"track_key":"song"}'
    )
    recommendations_df = open_live_recommendations(
        spark, str(tmp_path / "lists")
    ).read()
    counts_by_user = {
        row.user_id: len(row.recommendations or [])
        for row in recommendations_df.collect()
    }
    assert counts_by_user == {"u1": 0, "u2": 0, "u3": 1, "new": 2}


def test_repeated_refresh_produces_same_counts(spark, odd, tmp_path):
    for _ in range(2):
        command(
            spark, "refresh", odd, tmp_path / "store", "--output", tmp_path / "counts"
        )
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / "counts")),
            open_database(odd),
            REFRESH_SERVING_TABLES_SQL,
        )

    command(spark, "count-tables", tmp_path / "store", "--output", tmp_path / "recount")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "recount")),
        open_database(odd),
        REFRESH_SERVING_TABLES_SQL,
    )


def test_find_playlists_filters_by_owner_or_id(spark, odd, tmp_path):
    for option, column, value in (
        ("--user", "user_id", "u0"),
        ("--playlist", "playlist_id", "p3"),
    ):
        command(
            spark,
            "find-playlists",
            f"{odd}/playlists.parquet",
            option,
            value,
            "--output",
            tmp_path,
        )
        expected_sql = f"SELECT playlist_id FROM playlists WHERE {column} = '{value}'"
        assert_matches_sql(
            spark.read.parquet(str(tmp_path)).select("playlist_id"),
            open_database(odd),
            expected_sql,
        )
