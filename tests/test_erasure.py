"""Tests for user data erasure. Accounts and malformed lines and messages are synthetic."""

import pytest
from pyspark.sql import functions as F

from playlytics.operators.erasure import mark_lines, mark_messages, mark_rows
from playlytics.plans.erasure import erase_listeners
from playlytics.sources.snapshot import Snapshot
from playlytics.sources.tables import ParquetTable
from tests.builders import command, make_df, table, collect_sorted_tuples
from tests.comparison import assert_matches_sql, open_database


def test_mark_lines_matches_first_field_or_substring_if_no_tab(spark):
    expected = {
        "ann\tx": True,
        "zoë\t" + "x\t" * 12: True,
        "ann": True,
        "cut off zoë here": True,
        "anne\tx": False,
        "Ann\tx": False,
        " ann\tx": False,
        "bob\tann": False,
        "\tann": False,
        "": False,
        None: False,
    }
    assert (
        dict(
            collect_sorted_tuples(
                mark_lines(make_df(spark, line=expected), ["ann", "zoë"]),
                "row.line",
                "erased",
            )
        )
        == expected
    )


def test_mark_messages_matches_key_user_id_or_substring_if_malformed(spark):
    cases = [
        (b"ann", b'{"user_id": "bob"}', True),
        (b"ann", None, True),
        (b"bob", b'{"user_id": "ann"}', True),
        (None, b'{"user_id": "\\u0061nn"}', True),
        (None, b'{"user_id": 7.50}', True),
        (None, b'{"user_id": "ann", "tra', True),
        (None, b"\xf0ann\xff", True),
        (b"anne", b'{"user_id": "bob", "track_name": "ann"}', False),
        (b"\xff", b"\xff", False),
        (None, None, False),
    ]
    rows = [
        {"message_id": n, "msg_key": key, "msg_value": value}
        for n, (key, value, _) in enumerate(cases)
    ]
    messages_df = table(spark, "play_messages", rows).withColumns(
        {"user_id": F.lit("extra"), "row": F.lit(1)}
    )
    marked_df = mark_messages(messages_df, ["ann", "7.50"])
    assert collect_sorted_tuples(marked_df, "row.message_id", "erased") == [
        (n, erased) for n, (_, _, erased) in enumerate(cases)
    ]
    assert collect_sorted_tuples(marked_df, "row.*") == collect_sorted_tuples(
        messages_df
    )


def test_empty_id_list_erases_nothing(spark):
    assert collect_sorted_tuples(
        mark_rows(make_df(spark, user_id=["ann", None]), []), "erased"
    ) == [(False,), (False,)]
    assert collect_sorted_tuples(
        mark_lines(make_df(spark, line=["ann", "ann\t"]), []), "erased"
    ) == [(False,), (False,)]


def test_erasure_is_idempotent_and_preserves_other_rows(spark, odd, tmp_path):
    for _ in range(2):
        command(
            spark,
            "erase-listeners",
            odd,
            tmp_path / "clean",
            "u0",
            "u1",
            "--output",
            tmp_path / "receipt",
        )
    report_df = spark.read.parquet(str(tmp_path / "receipt"))
    clean_snapshot = Snapshot(spark, str(tmp_path / "clean"))
    assert (
        dict(collect_sorted_tuples(report_df, "table_name", "rows_removed"))[
            "play_history"
        ]
        > 0
    )
    for name in ("play_history", "playlists", "playlist_commands"):
        expected_sql = f"FROM {name} WHERE (user_id IN ('u0', 'u1')) IS NOT TRUE"
        assert_matches_sql(
            spark.read.parquet(clean_snapshot.path(name)),
            open_database(odd),
            expected_sql,
        )

    rerun_report_df = erase_listeners(
        clean_snapshot, Snapshot(spark, str(tmp_path / "again")), ["u0", "u1", None]
    )
    assert collect_sorted_tuples(rerun_report_df) == collect_sorted_tuples(
        report_df.withColumn("rows_removed", F.lit(0))
    )


def test_erasure_fails_if_write_loses_rows(spark, odd, tmp_path, monkeypatch):
    real_replace = ParquetTable.replace
    monkeypatch.setattr(
        ParquetTable,
        "replace",
        lambda self, df: real_replace(self, df.filter(F.rand(0) < 0.5)),
    )
    with pytest.raises(RuntimeError, match="to be kept"):
        erase_listeners(Snapshot(spark, odd), Snapshot(spark, str(tmp_path)), ["u0"])


@pytest.mark.parametrize(
    ("target", "user_ids"),
    [(".", ["u0"]), ("raw_log.parquet/copy", ["u0"]), ("copy", [""]), ("copy", "u0")],
)
def test_rejects_target_inside_source_and_overly_broad_ids(
    spark, tmp_path, target, user_ids
):
    with pytest.raises(ValueError):
        erase_listeners(
            Snapshot(spark, str(tmp_path)),
            Snapshot(spark, f"{tmp_path}/{target}"),
            user_ids,
        )
