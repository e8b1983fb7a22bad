"""Tests for the catalog and track identity resolution. Malformed lines and documents are synthetic."""

import itertools
import json
import random

import pytest

from playlytics.operators.identity import identity_clusters, near_duplicate_tracks
from playlytics.plans import catalog
from playlytics.sources.tables import ParquetTable
from tests.builders import (
    make_df,
    history,
    read_output_lines,
    make_plays,
    collect_sorted_tuples,
    write_lines,
)


def line(key: str, artist: str, title: str = "Song") -> list[str]:
    return ["u1", "", "", artist, "", title, key]


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "catalog"))


def test_catalog_keeps_first_valid_spelling_and_export_round_trips(
    spark, table, tmp_path
):
    history_path = write_lines(
        tmp_path / "history",
        [line("é", "\u2003"), line("é", " Éclair"), line("é", "ÉCLAIR"), "cut"],
    )
    live_path = write_lines(
        tmp_path / "live",
        [line("é", "Live"), line("a", "Moth"), [*line("b", "Wide"), "extra"]],
    )
    expected = [("a", "Moth", "Song"), ("é", " Éclair", "Song")]
    wire_names = {"artist_name": "act"}

    reports = catalog.build_catalog(
        spark, history_path, live_path, table, str(tmp_path / "export"), wire_names
    )

    assert reports == [
        catalog.SourceReport("history", 4, 2, 1),
        catalog.SourceReport("live", 3, 1, 2),
    ]
    assert collect_sorted_tuples(table.read()) == expected
    exported = read_output_lines(tmp_path / "export")
    assert [json.loads(text)["act"] for text in exported] == [
        "Moth",
        " Éclair",
    ] and "É" in exported[1]
    assert catalog.import_catalog(
        spark, str(tmp_path / "export"), table, wire_names
    ) == catalog.ImportReport(2, 0)
    assert collect_sorted_tuples(table.read()) == expected


def test_history_is_required_and_live_slice_is_optional(spark, table, tmp_path):
    existing_path = write_lines(tmp_path / "history", [line("a", "Moth")])
    missing_path = str(tmp_path / "missing")
    with pytest.raises(FileNotFoundError):
        catalog.build_catalog(spark, missing_path, existing_path, table)
    catalog.build_catalog(spark, existing_path, missing_path, table)
    assert collect_sorted_tuples(table.read(), "track_key") == [("a",)]


def test_import_rejects_malformed_documents_and_duplicate_ids(spark, table, tmp_path):
    documents = [
        '{"_id": "\\u00e9", "artist_name": "First"}',
        ',{"_id": "é"}',
        ',{"_id": 7}',
        ',{"_id": "cut',
        ",{}",
    ]
    export_path = write_lines(tmp_path / "export.json", ["[", *documents, "", "]"])
    assert catalog.import_catalog(spark, export_path, table) == catalog.ImportReport(
        imported=1, rejected=4
    )
    assert collect_sorted_tuples(table.read()) == [("é", "First", None)]


def test_merge_adds_and_repairs_entries_only_once(spark, tmp_path):
    catalog_df = make_df(
        spark, track_key="abc", artist_name=["Kept", " ", None], track_name=["Song"] * 3
    )
    merged_table = catalog.open_merged_catalog(spark, str(tmp_path))
    for artist in ("New", "Newer"):
        plays_df = history(
            spark,
            [
                {"track_key": key, "artist_name": artist, "track_name": "Song"}
                for key in "abd"
            ],
        )
        catalog.merge_catalog_additions(catalog_df, plays_df, merged_table)
    assert collect_sorted_tuples(
        merged_table.read(), "track_key", "artist_name", "status"
    ) == [
        ("a", "Kept", "kept"),
        ("b", "New", "repaired"),
        ("c", None, "kept"),
        ("d", "New", "added"),
    ]


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_near_duplicates_match_brute_force_comparison(spark):
    rng = random.Random(3)

    def add_typo(title: str) -> str:
        index = rng.randrange(len(title))
        return (
            title[:index]
            + rng.choice(["", "x", "é", "🦋🦋"])
            + title[index + rng.randrange(2) :]
        )

    # The numbered titles share signatures, which forces their oversized buckets to be split further.
    numbered_titles = {
        f"the same long opening, part {rng.randrange(10**5)}" for _ in range(120)
    }
    typos = {
        add_typo(add_typo(title))
        for title in ("low tide", "aaaaaaaaaa", "paper||lanterns")
        for _ in range(25)
    }
    titles = sorted(numbered_titles | typos)
    expected = {
        (f"moth||{title_a}", f"moth||{title_b}", distance)
        for title_a, title_b in itertools.combinations(
            [title for title in titles if len(title) >= 8], 2
        )
        if (distance := edit_distance(title_a, title_b)) <= 2
    }
    keys = [f"moth||{title}" for title in titles] + [
        "other||low tide",
        "||low tide",
        "||low tides",
        "low tide",
        None,
    ]

    duplicates_df = near_duplicate_tracks(
        make_plays(spark, [("u1", key) for key in keys])
    )

    assert collect_sorted_tuples(duplicates_df, "key_a", "key_b", "distance") == sorted(
        expected, key=repr
    )


def test_identity_clusters_resolve_long_transitive_id_chains(spark):
    chain = [(f"k{i + offset:03}", f"t{i}") for i in range(150) for offset in (0, 1)]
    plays = [
        {
            "track_key": key,
            "track_id": track_id,
            "artist_name": "Moth",
            "track_name": "Song",
        }
        for key, track_id in [*chain, ("k077", None), ("alone", ""), ("apart", "")]
    ]
    clusters_df = identity_clusters(history(spark, plays)).select(
        "canonical_key", "cluster_keys", "cluster_plays"
    )
    assert collect_sorted_tuples(clusters_df.distinct()) == [
        ("alone", 1, 1),
        ("apart", 1, 1),
        ("k077", 151, 301),
    ]
