"""Tests for reading and writing play files. Malformed lines are synthetic."""

import gzip

from playlytics.plans.statistics import StatsReport, history_stats
from playlytics.schemas import KEYED_PLAY, string_schema
from playlytics.sources.play_files import (
    read_history,
    read_lenient,
    read_lines,
    read_strict,
    read_untyped,
    write_history,
)
from playlytics.sources.snapshot import Snapshot
from playlytics.sources.tables import scratch_table
from tests.builders import (
    history,
    read_output_lines,
    collect_sorted_tuples,
    write_lines,
)
from tests.odd_snapshot import write_snapshot

THREE_FIELD_SCHEMA = string_schema("a", "b", "c")
LINES = ['"open\t b \t\\', "", " \t ", "#short", "\t\tnull", "1\t2\t3\t4"]


def test_line_numbers_preserve_order_across_files_and_splits(
    spark, configure, tmp_path
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    )
    input_dir = tmp_path / "plays 100% é"
    lines = [f"line {i}" for i in range(900)]
    write_lines(input_dir / "part-9", lines[:400])
    write_lines(input_dir / "part-10", lines[400:403])
    (input_dir / "part-11.gz").write_bytes(
        gzip.compress("\n".join(lines[403:]).encode())
    )

    rows = read_lines(spark, str(input_dir)).collect()

    assert len({row.line_no for row in rows}) == len(lines)
    assert [row.line for row in sorted(rows)] == lines


def test_read_strict_keeps_lines_with_expected_field_count_unchanged(spark, tmp_path):
    df = read_strict(spark, write_lines(tmp_path / "plays", LINES), THREE_FIELD_SCHEMA)
    assert collect_sorted_tuples(df, "a", "b", "c") == [
        ('"open', " b ", "\\"),
        ("", "", "null"),
    ]


def test_read_lenient_pads_missing_fields_and_drops_extra_fields(spark, tmp_path):
    df = read_lenient(
        spark, write_lines(tmp_path / "plays", LINES), THREE_FIELD_SCHEMA, ordered=False
    )
    assert collect_sorted_tuples(df) == [
        ('"open', " b ", "\\"),
        ("#short", None, None),
        ("1", "2", "3"),
        (None, None, "null"),
    ]


def test_read_untyped_infers_columns_from_first_non_blank_line(spark, tmp_path):
    df = read_untyped(
        spark, write_lines(tmp_path / "plays", ["\t", "a\tb", "1\t2\t3", "x"])
    )
    assert df.columns == ["_c0", "_c1"]
    assert collect_sorted_tuples(df) == [("1", "2"), ("a", "b"), ("x", None)]


def test_write_history_overwrites_archive_and_round_trips(spark, tmp_path):
    plays_df = history(
        spark,
        [
            {"user_id": "u1", "artist_name": ' "Moth\\ ', "track_key": "🦋"},
            {"track_name": "null"},
        ],
    )
    write_history(history(spark, [{"user_id": "earlier"}]), str(tmp_path))

    assert write_history(plays_df, str(tmp_path)) == 2
    assert read_output_lines(tmp_path) == [
        'u1\t\t\t "Moth\\ \t\t\t🦋',
        "\t\t\t\t\tnull\t",
    ]
    assert collect_sorted_tuples(
        read_history(spark, str(tmp_path), ordered=False)
    ) == collect_sorted_tuples(plays_df, *KEYED_PLAY.names)


def test_falls_back_to_table_only_for_rows_not_representable_as_text(
    spark, tmp_path, caplog
):
    titles = ["plain", "two\nlines", None, "a\ttab", "last"]
    plays = [
        {"seq": 10 * i, "track_name": title, "user_id": ""}
        for i, title in enumerate(titles)
    ]
    lines = [
        {"line_no": i, "line": line}
        for i, line in enumerate(["\ufeffmarked", "a\rb", "plain"])
    ]
    snapshot = Snapshot(
        spark, write_snapshot(tmp_path, {"play_history": plays, "raw_log": lines})
    )

    history_df = read_history(spark, snapshot.history_files())
    assert [(row.track_name, row.user_id) for row in sorted(history_df.collect())] == [
        (title, None) for title in titles
    ]
    assert (
        any(name.endswith(".txt") for name in history_df.inputFiles())
        and "2 rows of play_history" in caplog.text
    )
    log_rows = sorted(read_lines(spark, snapshot.line_files("raw_log")).collect())
    assert [row.line for row in log_rows] == [row["line"] for row in lines]


def test_history_stats_counts_plays_with_all_null_fields(spark, tmp_path):
    play = {
        "played_at": "2009-01-01T10:00:00Z",
        "artist_name": "a",
        "track_name": "t",
        "track_key": "a||t",
    }
    write_history(history(spark, [play, {}]), str(tmp_path))
    table = scratch_table(spark)
    assert (
        history_stats(spark, str(tmp_path), table, wire_names={"top_tracks": "songs"})
    ) == StatsReport(2)
    assert collect_sorted_tuples(table.read().groupBy("kind").count()) == [
        ("plays_per_hour", 2),
        ("songs", 2),
        ("top_artists", 2),
    ]
