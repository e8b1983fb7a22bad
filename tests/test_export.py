"""Tests for exporting the serving tables as JSON documents."""

import datetime
import json
from collections import defaultdict

import pytest

from playlytics.queries import catalog, charts, live, playlists, serving
from playlytics.schemas import APPLICATION_NAMES
from playlytics.sources.document_files import (
    export_arrays,
    export_lines,
    read_documents,
)
from tests.builders import BASE_TIME, command, make_df, collect_sorted_tuples
from tests.comparison import assert_matches_sql, open_database


def canonicalize_documents(documents) -> list[str]:
    return sorted(json.dumps(document, sort_keys=True) for document in documents)


def make_non_null_dict(names: str, values) -> dict:
    return {
        name: value
        for name, value in zip(names.split(), values, strict=True)
        if value is not None
    }


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_exports_every_table_with_application_field_names(request, spark, data):
    snapshot_dir = request.getfixturevalue(data)
    database = open_database(snapshot_dir)
    exported = defaultdict(list)
    for name, document in serving.export_serving_documents(
        spark, snapshot_dir
    ).collect():
        exported[name].append(json.loads(document))

    def fetch_rows(sql: str) -> list[tuple]:
        return database.sql(sql).fetchall()

    def to_extended_json_date(timestamp: datetime.datetime | None) -> dict | None:
        return timestamp and {
            "$date": timestamp.isoformat(timespec="milliseconds") + "Z"
        }

    kind_names = {
        "top_artists": "top_artistes",
        "top_tracks": "top_musiques",
        "plays_per_hour": "ecoutes_par_heure",
    }
    expected = {
        "catalog": [
            make_non_null_dict("_id nom_artiste nom_musique", row)
            for row in fetch_rows(catalog.BUILD_CATALOG_SQL)
        ],
        "playlists": [
            make_non_null_dict(
                "_id user_id nom musiques date_creation",
                [*row, to_extended_json_date(created_at)],
            )
            for *row, created_at in fetch_rows(playlists.APPLY_PLAYLIST_COMMANDS_SQL)
        ],
        "history_stats": [
            make_non_null_dict(
                "type rang cle_musique nom_artiste nom_musique heure nb_ecoutes",
                [kind_names[kind], *row],
            )
            for kind, *row in fetch_rows(charts.HISTORY_STATS_SQL)
        ],
        "live_counts": [
            make_non_null_dict(
                "fenetre_debut fenetre_fin cle_musique nom_artiste nom_musique nb_ecoutes",
                row,
            )
            | {"_id": make_non_null_dict("fenetre_debut cle_musique", [row[0], row[2]])}
            for row in fetch_rows(live.LIVE_TRACK_COUNTS_SQL)
        ],
    }
    recommendations = exported.pop("recommendations")
    assert exported.keys() == expected.keys()
    for name, documents in expected.items():
        assert canonicalize_documents(exported[name]) == canonicalize_documents(
            documents
        )

    listener_count = dict(fetch_rows(serving.REFRESH_SERVING_TABLES_SQL))[
        "recommendations"
    ]
    assert (
        len({document["_id"] for document in recommendations})
        == len(recommendations)
        == listener_count
    )
    for document in recommendations:
        assert document.keys() == {"_id", "date_calcul", "recommandations"}
        entries = document["recommandations"]
        assert all(
            entry.keys() - {"nom_artiste", "nom_musique"} == {"cle_musique", "score"}
            for entry in entries
        )
        scores = [entry["score"] for entry in entries]
        assert scores == sorted((round(score, 4) for score in scores), reverse=True)


def test_export_truncates_timestamps_to_milliseconds_and_preserves_arrays(
    spark, tmp_path
):
    before_1970 = datetime.datetime(1969, 12, 31, 23, 59, 59, 999999, datetime.UTC)
    timestamps = [BASE_TIME.replace(microsecond=7999), before_1970, None]
    documents_df = make_df(
        spark, at=timestamps, tracks=[["é🎵", None, "é🎵"], [], None]
    )
    assert collect_sorted_tuples(export_lines(documents_df, str(tmp_path))) == [
        ('{"at":{"$date":"1969-12-31T23:59:59.999Z"},"tracks":[]}',),
        ('{"at":{"$date":"2025-03-10T18:00:00.007Z"},"tracks":["é🎵",null,"é🎵"]}',),
        ("{}",),
    ]


def test_json_array_files_round_trip_regardless_of_formatting(spark, tmp_path):
    ids = [f'é🎵 "{i}"\n' for i in range(50)]
    documents_df = make_df(spark, _id=ids)
    exported_rows = collect_sorted_tuples(
        export_arrays(documents_df, str(tmp_path / "export"), array_bytes=300)
    )
    file_contents = [
        part.read_text("utf-8") for part in (tmp_path / "export").glob("part-*")
    ]
    assert len(file_contents) > 1 and "é🎵" in "".join(file_contents)
    assert sorted(
        document["_id"] for text in file_contents for document in json.loads(text)
    ) == sorted(ids)

    (tmp_path / "edited").mkdir()
    for i, text in enumerate(file_contents):
        (tmp_path / "edited" / f"{i}.json").write_text(
            json.dumps(json.loads(text), indent=i or None)
        )
    assert (
        collect_sorted_tuples(
            read_documents(documents_df, str(tmp_path / "edited"), arrays=True)
        )
        == exported_rows
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3])
def test_every_part_file_contains_a_json_array(spark, tmp_path, size):
    export_arrays(spark.range(size), str(tmp_path), array_bytes=8)
    arrays = [json.loads(part.read_text()) for part in tmp_path.glob("part-*")]
    assert arrays and sum(map(len, arrays)) == size


def test_export_overwrites_previous_output_and_catalog_round_trips(
    spark, odd, tmp_path
):
    command(spark, "refresh", odd, tmp_path / "store")
    for _ in range(2):
        command(
            spark,
            "export-documents",
            tmp_path / "store",
            tmp_path / "export",
            "--output",
            tmp_path / "counts",
        )
    expected_sql = f"FROM ({serving.REFRESH_SERVING_TABLES_SQL}) AS counts(table_name, count) WHERE table_name <> 'archive'"
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "counts")), open_database(odd), expected_sql
    )

    wire_name_args = "--wire-names", json.dumps(APPLICATION_NAMES)
    for format_args in ([], ["--array"]):
        command(
            spark,
            "import-catalog",
            tmp_path / "export/catalog.json",
            tmp_path / "imported",
            *wire_name_args,
            *format_args,
        )
        imported_df, original_df = (
            spark.read.parquet(str(tmp_path / name))
            for name in ("imported", "store/catalog")
        )
        assert collect_sorted_tuples(imported_df) == collect_sorted_tuples(original_df)
