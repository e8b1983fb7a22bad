"""Per-listener views of the message stream: sessions and latest plays.

Plays are pre-aggregated within each partition, so even a very active account shuffles few rows.
The partial results are merged with each affected listener's state in Spark's state store. A batch
therefore never reads the table, and late plays are never dropped.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlytics.functions.times import format_epoch_second
from playlytics.kernels.listeners import (
    latest_plays,
    to_session_spans,
    update_latest,
    update_sessions,
)
from playlytics.operators.plays import PLAY_KEY_COLUMNS, with_epoch_seconds
from playlytics.operators.sessions import SESSION_GAP
from playlytics.sources.batched import KeyedTable
from playlytics.streaming.runner import Schedule, start_foreach_batch, apply_with_state

_SESSION_SCHEMA = "user_id string, started bigint, ended bigint, plays bigint"
_LAST_PLAYED_SCHEMA = "user_id string, last_played_at string, recent_tracks array<string>, recent_times array<string>"


def open_sessions(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of ``start_sessions``."""
    schema = "user_id string, started_at string, ended_at string, plays bigint"
    return KeyedTable(spark, path, schema, ["user_id", "started_at"])


def start_sessions(
    messages: DataFrame, table: KeyedTable, schedule: Schedule, gap: int = SESSION_GAP
) -> StreamingQuery:
    """Incrementally sessionize each listener's plays. A late play can extend a session or merge two."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        time_cols = {
            f"{name}_at": format_epoch_second(F.col(name))
            for name in ("started", "ended")
        }
        table.upsert(
            batch_df.withColumns(time_cols), batch_id, delete_if=F.col("plays") == 0
        )

    plays = with_epoch_seconds(messages.select("user_id", "played_at").dropna()).drop(
        "played_at"
    )
    spans = plays.mapInPandas(
        lambda batches: to_session_spans(gap, batches), _SESSION_SCHEMA
    )
    state_schema = "starts array<bigint>, ends array<bigint>, plays array<bigint>"
    sessions = apply_with_state(
        spans, "user_id", partial(update_sessions, gap), _SESSION_SCHEMA, state_schema
    )
    return start_foreach_batch(sessions, upsert_batch, table, schedule)


def open_last_played(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of ``start_last_played``. ``recent_times`` and ``recent_tracks`` are parallel arrays."""
    return KeyedTable(spark, path, _LAST_PLAYED_SCHEMA, ["user_id"])


def start_last_played(
    messages: DataFrame, table: KeyedTable, schedule: Schedule, n: int = 5
) -> StreamingQuery:
    """Maintain each listener's ``n`` latest plays, ordered by play time rather than arrival time."""
    plays = with_epoch_seconds(messages.select(*PLAY_KEY_COLUMNS).dropna()).drop(
        "second"
    )
    latest_per_partition = plays.mapInPandas(
        lambda batches: latest_plays(n, batches), plays.schema
    )
    state_schema = "times array<string>, tracks array<string>"
    recent_plays = apply_with_state(
        latest_per_partition,
        "user_id",
        partial(update_latest, n),
        _LAST_PLAYED_SCHEMA,
        state_schema,
    )
    return start_foreach_batch(recent_plays, table.upsert, table, schedule)
