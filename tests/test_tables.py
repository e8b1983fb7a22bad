"""Tests for serving tables and message topics."""

import json
import time
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from playlytics.sources import batched, topics
from playlytics.sources.batched import AppendTable, KeyedTable, open_keyed_table
from playlytics.sources.tables import open_recommendations, table_address
from playlytics.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_rows,
    open_topic,
)
from tests.builders import (
    BASE_TIME,
    command,
    make_df,
    collect_sorted_tuples,
    write_lines,
)


@pytest.fixture
def counts(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), "key string, plays bigint", ["key"], lookup_by=["key"]
    )


def upsert(table: KeyedTable, play_counts: dict, batch_id: int | None = None) -> None:
    updates_df = make_df(table.spark, key=play_counts, plays=play_counts.values())
    table.upsert(updates_df, batch_id, delete_if=F.col("plays") == 0)


def test_upsert_keeps_latest_row_per_key_including_null_keys(spark, counts):
    upsert(counts, {"a": 1, "b": 1, None: 1})
    upsert(counts, {"a": 2, "b": 0, None: 3})

    assert collect_sorted_tuples(counts.read()) == [("a", 2), (None, 3)]
    assert collect_sorted_tuples(
        counts.lookup(make_df(spark, key=[None, None, "b"]))
    ) == [(None, 3)]


def test_filtered_lookup_excludes_deleted_rows(spark, counts):
    upsert(counts, {"a": 5, "b": 5, "c": 1})
    upsert(counts, {"a": 0})
    assert collect_sorted_tuples(
        counts.lookup(make_df(spark, key="abc"), within=F.col("plays") >= 5)
    ) == [("b", 5)]


def test_large_table_lookup_pushes_down_bucket_filter(
    spark, counts, as_if_large, capsys
):
    counts.seed(make_df(spark, key=[None, *map(str, range(500))], plays=[1] * 501))
    upsert(counts, {"7": 2, "8": 0})
    matched_df = counts.lookup(make_df(spark, key=["7", "8", "9", "absent", None]))
    matched_df.explain("formatted")

    assert "In(_bucket" in capsys.readouterr().out
    assert collect_sorted_tuples(matched_df) == [("7", 2), ("9", 1), (None, 1)]


def test_batch_writes_are_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "key string")
    for _ in range(2):
        table.seed(make_df(spark, key="a"))
        table.append(make_df(spark, key="b"), 0)
    assert collect_sorted_tuples(table.read()) == [("a",), ("b",)]


def test_uncommitted_batch_is_ignored_until_rewritten(counts, tmp_path):
    upsert(counts, {"a": 1}, 0)
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    assert collect_sorted_tuples(counts.read()) == []

    upsert(counts, {"b": 2}, 0)
    assert collect_sorted_tuples(counts.read()) == [("b", 2)]


def test_batches_are_compacted_at_merge_threshold(spark, counts, monkeypatch):
    monkeypatch.setattr(batched, "BATCHES_PER_MERGE", 3)
    counts.seed(make_df(spark, key="ab", plays=[1, 1]))
    for batch_id, play_counts in [
        (0, {"a": 0}),
        (2, {"c": 1}),
        (3, {"c": 2}),
        (4, {"d": 1}),
        (2, {"c": 9}),
    ]:
        upsert(counts, play_counts, batch_id)

    def count_input_dirs() -> int:
        return len({Path(path).parent for path in counts.read().inputFiles()})

    expected = [("b", 1), ("c", 2), ("d", 1)]
    assert (collect_sorted_tuples(counts.read()), count_input_dirs()) == (expected, 3)
    assert [Path(folder).name for folder in counts.superseded()] == [
        f"batches_{n}_to_{n}" for n in (0, 2, 3)
    ]
    counts.compact()
    assert (collect_sorted_tuples(counts.read()), count_input_dirs()) == (expected, 1)


def test_compacted_batches_are_compacted_again(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batched, "BATCHES_PER_MERGE", 3)
    table = AppendTable(spark, str(tmp_path), "id bigint")
    for row_id in range(12):
        table.append(spark.range(row_id, row_id + 1, numPartitions=1))

    assert sorted(collect_sorted_tuples(table.read())) == [
        (row_id,) for row_id in range(12)
    ]
    assert (
        min(Path(path).parent.name for path in table.read().inputFiles())
        == "batches_0_to_6"
    )


def register_mock_connector(spark, format_name: str, output_dir: Path):
    """Register a mock data source that records write requests, and return a function that lists them in order."""

    class RecordingWriter(DataSourceWriter):
        def __init__(self, request):
            self.request = request

        def write(self, rows):
            for row in rows:
                payload = json.dumps(
                    {**self.request, "document": row.asDict(True)},
                    default=lambda data: data.decode(),
                )
                (output_dir / f"{time.time_ns()}-{uuid.uuid4().hex}").write_text(
                    payload
                )
            return WriterCommitMessage()

    class MockDataSource(DataSource):
        @classmethod
        def name(cls):
            return format_name

        def writer(self, schema, overwrite):
            return RecordingWriter({"overwrite": overwrite, **self.options})

    spark.dataSource.register(MockDataSource)
    return lambda: [
        json.loads(path.read_text()) for path in sorted(output_dir.iterdir())
    ]


@pytest.fixture
def sent_to_store(spark, tmp_path):
    return register_mock_connector(spark, "mongodb", tmp_path)


@pytest.fixture
def sent_to_broker(spark, tmp_path, monkeypatch):
    # Spark reserves the name "kafka" for its own connector.
    monkeypatch.setattr(topics, "KAFKA_FORMAT", "broker")
    return register_mock_connector(spark, "broker", tmp_path)


def test_mongodb_write_sets_id_and_maps_field_names(spark, sent_to_store):
    recommendations_df = make_df(
        spark, user_id=["u1"], recommendations=[[{"track_key": "a", "score": 0.5}]]
    )
    open_recommendations(
        spark, "mongodb://store/music.lists", {"track_key": "song"}
    ).replace(recommendations_df)

    document = {"_id": "u1", "recommendations": [{"song": "a", "score": 0.5}]}
    expected_request = {
        "overwrite": True,
        "connection.uri": "mongodb://store/music.lists",
        "document": document,
    }
    assert sent_to_store() == [expected_request]


def test_mongodb_upserts_documents_by_composite_key(spark, sent_to_store):
    table = open_keyed_table(
        spark, "mongodb://store/music.live", "", ["minute", "key"], {"key": "song"}
    )
    table.upsert(make_df(spark, minute=[1], key=["a"], plays=[2]), 0)

    (request,) = sent_to_store()
    assert request["document"] == {
        "_id": {"minute": 1, "song": "a"},
        "minute": 1,
        "song": "a",
        "plays": 2,
    }
    assert (
        request["overwrite"],
        request["upsertdocument"],
        request["idfieldlist"],
    ) == (False, "true", "_id")


def test_kafka_publish_preserves_per_key_order_across_batches(
    spark, sent_to_broker, as_if_large, monkeypatch
):
    monkeypatch.setattr(topics, "MESSAGES_PER_WAVE", 8)
    key_by_line = {
        line: "hot" if line % 3 else f"u{line % 2}" for line in reversed(range(20))
    }
    values = [str(line).encode() for line in key_by_line]
    messages_df = make_df(
        spark,
        line=key_by_line,
        msg_key=map(str.encode, key_by_line.values()),
        msg_value=values,
    )

    assert (
        open_topic(spark, "kafka://one:9092/plays?kafka.acks=all").publish(
            messages_df, "line"
        )
        == 20
    )

    requests = sent_to_broker()
    assert {
        (request["kafka.bootstrap.servers"], request["topic"], request["kafka.acks"])
        for request in requests
    } == {("one:9092", "plays", "all")}
    for key in set(key_by_line.values()):
        sent_lines = [
            int(request["document"]["value"])
            for request in requests
            if request["document"]["key"] == key
        ]
        assert sent_lines == sorted(
            line for line in key_by_line if key_by_line[line] == key
        )


def test_kafka_publish_encodes_each_batch_at_send_time(
    spark, sent_to_broker, monkeypatch
):
    monkeypatch.setattr(topics, "MESSAGES_PER_WAVE", 2)
    payloads = iter([b"early", b"late"])

    def encode_batch(batch_df):
        return batch_df.withColumns(
            {"msg_key": F.lit(b"u"), "msg_value": F.lit(next(payloads))}
        )

    open_topic(spark, "kafka://one:9092/plays").publish(
        spark.range(3), "id", encode_batch
    )
    assert [request["document"]["value"] for request in sent_to_broker()] == [
        "early",
        "early",
        "late",
    ]


def test_kafka_subscribe_starts_at_latest_offset(spark, monkeypatch):
    options = {}
    record_df = make_df(
        spark,
        partition=[0],
        offset=[7],
        timestamp=[BASE_TIME],
        key=[b"k"],
        value=[b"v"],
    )
    monkeypatch.setattr(
        type(spark.readStream),
        "load",
        lambda _, **kwargs: options.update(kwargs) or record_df,
    )
    assert (
        open_topic(spark, "kafka://one:9092/plays?maxOffsetsPerTrigger=5")
        .subscribe()
        .first()
        .message_id
        == 7
    )
    assert options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "one:9092",
        "subscribe": "plays",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "5",
    }


def test_import_catalog_reads_single_line_array_with_mapped_field_names(
    spark, sent_to_store, tmp_path_factory
):
    documents = [
        {"_id": "a", "band": "First"},
        {"_id": 7},
        {"_id": "a", "band": "Second"},
    ]
    export_path = write_lines(
        tmp_path_factory.mktemp("export") / "catalog.json", [json.dumps(documents)]
    )
    mapping_args = "--wire-names", '{"artist_name": "band"}'
    command(
        spark,
        "import-catalog",
        export_path,
        "mongodb://store/music.catalog",
        "--array",
        *mapping_args,
    )
    assert [request["document"] for request in sent_to_store()] == [
        {"_id": "a", "band": "First", "track_name": None}
    ]


def test_resolves_table_and_topic_uris(spark):
    assert (
        table_address("mongodb://store/music?tls=true", "catalog")
        == "mongodb://store/music.catalog?tls=true"
    )
    assert (
        table_address("hdfs://cluster/serving/", "catalog")
        == "hdfs://cluster/serving/catalog"
    )
    assert open_topic(spark, "kafka://one:9092,two:9092/plays") == KafkaTopic(
        spark, "one:9092,two:9092", "plays"
    )
    assert open_topic(spark, "/topics/plays") == FolderTopic(spark, "/topics/plays")


def test_kafka_message_ids_are_unique_across_partitions(spark):
    columns = {"timestamp": [BASE_TIME] * 3, "key": [b"k"] * 3, "value": [b"v"] * 3}
    kafka_df = make_df(spark, partition=[0, 0, 1], offset=[0, 1, 0], **columns)
    assert (
        len({record.message_id for record in from_kafka_rows(kafka_df).collect()}) == 3
    )
