"""Test data builders. All users, artists and tracks in the tests are synthetic."""

import datetime
import json
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playlytics.cli import build_parser, run

_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_LINES_SCHEMA = pa.schema({"line_no": pa.int64(), "line": _TEXT})
_PLAY_FIELDS = (
    "user_id",
    "played_at",
    "artist_id",
    "artist_name",
    "track_id",
    "track_name",
    "track_key",
)
_PLAYLIST = {
    "playlist_id": _TEXT,
    "user_id": _TEXT,
    "playlist_name": _TEXT,
    "tracks": pa.list_(_TEXT),
}

TABLE_SCHEMAS = {
    "play_history": pa.schema(
        {"seq": pa.int64(), **dict.fromkeys(_PLAY_FIELDS, _TEXT)}
    ),
    "raw_log": _LINES_SCHEMA,
    "live_lines": _LINES_SCHEMA,
    "catalog_lines": _LINES_SCHEMA,
    "play_messages": pa.schema(
        {
            "message_id": pa.int64(),
            "arrived_at": _TIME,
            "msg_key": pa.binary(),
            "msg_value": pa.binary(),
        }
    ),
    "playlists": pa.schema({**_PLAYLIST, "created_at": _TIME}),
    "playlist_commands": pa.schema(
        {
            "command_id": pa.int64(),
            "op": _TEXT,
            **_PLAYLIST,
            "track_key": _TEXT,
            "issued_at": _TIME,
        }
    ),
    "documents": pa.schema({"doc_id": pa.int64(), "text": _TEXT}),
}

BASE_TIME = datetime.datetime(2025, 3, 10, 18, tzinfo=datetime.UTC)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the schema of the named snapshot table. Missing fields are null."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), TABLE_SCHEMAS[name]))


def history(spark: SparkSession, plays: Iterable[Mapping]) -> DataFrame:
    """Build a play history DataFrame, assigning ``seq`` in input order."""
    return table(
        spark, "play_history", ({"seq": seq, **play} for seq, play in enumerate(plays))
    )


def make_plays(spark: SparkSession, pairs: Iterable[tuple]) -> DataFrame:
    """Build a play history DataFrame with one row per ``(user_id, track_key)`` pair."""
    return history(
        spark,
        ({"user_id": user_id, "track_key": track_key} for user_id, track_key in pairs),
    )


def make_df(spark: SparkSession, **columns: Iterable) -> DataFrame:
    """Build a DataFrame from column names and their values."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def format_timestamp(timestamp: datetime.datetime) -> str:
    """Format a timestamp in the ISO 8601 format used by play files and messages."""
    return timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")


def make_message(
    message_id: int, arrived_at: datetime.datetime = BASE_TIME, **fields: object
) -> dict:
    """Build a topic record whose value is a JSON object of the given fields."""
    return {
        "message_id": message_id,
        "arrived_at": arrived_at,
        "msg_value": json.dumps(fields).encode(),
    }


def write_lines(path: Path, lines: Iterable[str | Iterable[str]]) -> str:
    """Write a text file and return its path. Each line is a string or an iterable of fields to join with tabs."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(
            (line if isinstance(line, str) else "\t".join(line)) + "\n"
            for line in lines
        ).encode()
    )
    return str(path)


def read_output_lines(folder: Path) -> list[str]:
    """Read all lines from a Spark output folder, in part file order."""
    return [
        line
        for part in sorted(folder.glob("part-*"))
        for line in part.read_bytes().decode().split("\n")[:-1]
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=repr
    )


def command(spark: SparkSession, *args: object) -> None:
    """Run a CLI command in the test Spark session."""
    run(spark, build_parser().parse_args([str(arg) for arg in args]))
