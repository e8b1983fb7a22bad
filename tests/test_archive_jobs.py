"""From a raw log to the archive and its statistics. The dirty log is made up for the tests."""

import hashlib

import pytest

from playlytics.operators.cohort import CohortRule
from playlytics.operators.quality import table_fingerprint
from playlytics.plans import archive, preparation, statistics
from playlytics.sources.tables import ParquetTable
from tests.builders import (
    history,
    read_output_lines,
    collect_sorted_tuples,
    write_lines,
)

LOG_ROWS = [
    ["u1", "2009-05-02T00:00:00Z", "", "GLASS HARBOR", "", "LOW TIDE"],
    ["u1", "2009-04-30T23:59:59Z", "a1", "Glass Harbor", "t1", "Low Tide"],
    ["u2", "2009-04-01T08:10:00Z", "", " glass  harbor ", "", "low tide"],
    ["u1", "", "", "Éclair", "", '"Open Quote'],
    ["u3", "2009-05-01T00:00:00Z", "", " ", "", "Debut"],
    ["u3", "2009-04-05T10:00:00Z", "too short"],
    ["u3", "2009-04-06T10:00:00Z", "", "Too", "", "Long", "extra"],
    ["no tab"],
]


@pytest.fixture
def log(tmp_path) -> str:
    return write_lines(tmp_path / "log.tsv", LOG_ROWS)


def make_keyed_line(index: int, track_key: str) -> str:
    return "\t".join([*LOG_ROWS[index], track_key])


def test_cohort_archives_are_keyed_split_and_overwritten_on_rerun(spark, log, tmp_path):
    output_paths = str(tmp_path / "history"), str(tmp_path / "live")
    preparation.prepare_cohort_archives(
        spark, log, *output_paths, CohortRule(min_plays=1)
    )
    # User u3 qualifies only because malformed lines count toward min_plays.
    report = preparation.prepare_cohort_archives(
        spark, log, *output_paths, CohortRule(min_plays=3)
    )

    assert report == preparation.CohortReport(3, 2, 2, history_lines=2, live_lines=2)
    assert read_output_lines(tmp_path / "history") == [
        make_keyed_line(1, "glass harbor||low tide"),
        make_keyed_line(3, 'éclair||"open quote'),
    ]
    assert read_output_lines(tmp_path / "live") == [
        make_keyed_line(4, "||debut"),
        make_keyed_line(0, "glass harbor||low tide"),
    ]


def test_seed_determines_sampled_users(spark, log, tmp_path):
    def get_first_sampled_user(seed: int) -> str:
        return min(
            ("u1", "u2", "u3"),
            key=lambda user: hashlib.md5(f"{seed}:{user}".encode()).digest(),
        )

    seed = next(seed for seed in range(99) if get_first_sampled_user(seed) == "u2")
    preparation.prepare_cohort_archives(
        spark, log, f"{tmp_path}/history", f"{tmp_path}/live", CohortRule(1, 1, seed)
    )
    assert read_output_lines(tmp_path / "history") == [
        make_keyed_line(2, "glass harbor||low tide")
    ]


def test_ingest_accounts_for_every_line_and_overwrites_outputs(spark, log, tmp_path):
    output_paths = str(tmp_path / "plays"), str(tmp_path / "quarantine")
    preparation.ingest_raw_log(spark, log, *output_paths)
    report = preparation.ingest_raw_log(spark, log, *output_paths, cutoff="2010-01-01")

    assert report == preparation.IngestReport(
        history_lines=5, live_lines=0, rejected_lines=3
    )
    assert [
        partition_dir.name for partition_dir in (tmp_path / "plays").glob("status=*")
    ] == ["status=history"]
    assert collect_sorted_tuples(spark.read.parquet(output_paths[1]), "line") == sorted(
        ("\t".join(line),) for line in LOG_ROWS[5:]
    )


def test_archive_excludes_plays_containing_delimiters(spark, tmp_path):
    plays_df = history(
        spark, [{"track_name": name} for name in ("fine", "a\tb", "a\nb", "a\rb")]
    )
    digest = int(hashlib.sha256(b"\t\t\t\t\tfine\t").hexdigest()[:15], 16)

    assert archive.archive_history(plays_df, str(tmp_path)) == archive.ArchiveReport(
        lines_written=1, left_out=3
    )
    assert collect_sorted_tuples(archive.verify_archive(spark, str(tmp_path))) == [
        (1, digest)
    ]


def test_fingerprint_ignores_row_order_but_detects_content_changes(spark):
    rows = [{"seq": 1, "user_id": "a"}, {"seq": 2, "user_id": None}]
    variants = (
        rows,
        rows[::-1],
        [rows[0], {"seq": 2, "user_id": ""}],
        [*rows, rows[0], rows[0]],
    )
    original, reordered, *changed = (
        table_fingerprint(history(spark, rows)).first() for rows in variants
    )
    assert original == reordered and original.fingerprint not in [
        other.fingerprint for other in changed
    ]


def test_merging_live_batch_is_idempotent(spark, tmp_path):
    existing_play = {"user_id": "u1", "track_key": "a"}
    new_play = {"track_key": "b"}
    merged_table = archive.open_merged_archive(spark, str(tmp_path))
    for _ in range(2):
        archive.merge_live_into_history(
            history(spark, [existing_play, existing_play]),
            history(spark, [existing_play, new_play, new_play]),
            merged_table,
        )
    assert collect_sorted_tuples(
        merged_table.read(), "source", "source_no", "track_key"
    ) == [("history", 0, "a"), ("live", 1, "b")]


def test_statistics_are_overwritten_on_rerun(spark, tmp_path):
    lines = [
        make_keyed_line(1, "low tide"),
        make_keyed_line(2, "low tide"),
        make_keyed_line(3, "open quote"),
    ]
    path = write_lines(tmp_path / "archive", lines)
    table = ParquetTable(spark, str(tmp_path / "stats"))
    statistics.history_stats(spark, path, table)

    assert statistics.history_stats(spark, path, table, n=1) == statistics.StatsReport(
        plays_read=3
    )
    assert collect_sorted_tuples(
        table.read(), "kind", "artist_name", "hour", "plays"
    ) == [
        ("plays_per_hour", None, 23, 1),
        ("plays_per_hour", None, 8, 1),
        ("plays_per_hour", None, None, 1),
        ("top_artists", "glass  harbor", None, 1),
        ("top_tracks", "Glass Harbor", None, 2),
    ]


def test_artist_totals_count_each_batch_once(spark, tmp_path):
    totals = statistics.ArtistTotals(spark, str(tmp_path))
    totals.seed(history(spark, [{"artist_name": "Moth"}]))
    for names in (["MOTH", None], [None, "MOTH"], ["moth "]):
        totals.add(history(spark, [{"artist_name": name} for name in names]))
    assert collect_sorted_tuples(totals.read()) == [("moth", 1, 2), (None, 0, 1)]
