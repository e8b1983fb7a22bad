"""Streaming jobs for playlist commands, which may be duplicated or arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlytics.kernels.playlists import update_playlist
from playlytics.operators.frames import union_all
from playlytics.operators.ordered import OrderedGroups
from playlytics.operators.playlists import is_valid_mutation, list_or_empty
from playlytics.operators.ratings import USER_TRACK_KEYS
from playlytics.schemas import PLAYLIST
from playlytics.sources.batched import AppendTable, KeyedTable
from playlytics.streaming.runner import Schedule, start_foreach_batch, apply_with_state

_MICROS_PER_SECOND = 1_000_000
_MIN_COMMAND_ID = -(2**63)

# Payload of an insert. It is serialized as JSON so that its timestamp and nulls pass through Python unchanged.
_INITIAL_PLAYLIST_SCHEMA = (
    "user_id string, playlist_name string, tracks array<string>, micros bigint"
)

# A play has a `message_id`; an addition has a `command_id`.
_PLAY_OR_ADDITION_SCHEMA = "user_id string, track_key string, micros bigint, message_id bigint, command_id bigint, playlist_id string"


def open_synced_playlists(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of ``start_playlist_sync``."""
    return KeyedTable(spark, path, PLAYLIST, ["playlist_id"])


def start_playlist_sync(
    commands: DataFrame, table: KeyedTable, schedule: Schedule, playlists: DataFrame
) -> StreamingQuery:
    """Maintain the playlist table as if each command were applied exactly once, in command ID order.

    Spark's state store holds each playlist's commands since its last delete, which take about as
    much space as its row. A batch therefore reads no table, even for late commands, and its cost
    scales with its output. The initial ``playlists`` are read only on the first run, as inserts
    that precede all commands.
    """
    seed_table = AppendTable(table.spark, f"{table.path}/origin", PLAYLIST)
    seed_table.seed(playlists)
    seed_inserts = (
        seed_table.stream_seed()
        .withColumnRenamed("created_at", "issued_at")
        .withColumn("op", F.lit("insert"))
    )
    insert_payload = F.to_json(
        F.struct(
            "user_id",
            "playlist_name",
            "tracks",
            F.unix_micros("issued_at").alias("micros"),
        )
    )
    changes = (
        union_all(seed_inserts, commands)
        .filter(is_valid_mutation())
        .select(
            "playlist_id",
            F.coalesce("command_id", F.lit(_MIN_COMMAND_ID)).alias("command_id"),
            "op",
            F.when(F.col("op") == "append", F.col("track_key"))
            .otherwise(insert_payload)
            .alias("detail"),
        )
    )
    state_schema = "command_ids array<bigint>, ops array<string>, details array<string>"
    output_schema = "playlist_id string, opening string, added array<string>"

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = batch_df.withColumn(
            "opening", F.from_json("opening", _INITIAL_PLAYLIST_SCHEMA)
        ).select("*", "opening.*")
        derived_columns = {
            "tracks": F.concat(list_or_empty("tracks"), "added"),
            "created_at": F.timestamp_micros("micros"),
        }
        table.upsert(
            parsed.withColumns(derived_columns), batch_id, delete_if=F.isnull("opening")
        )

    return start_foreach_batch(
        apply_with_state(
            changes, "playlist_id", update_playlist, output_schema, state_schema
        ),
        upsert_batch,
        table,
        schedule,
    )


def open_adds_after_play(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of ``start_prompted_additions``."""
    schema = (
        "command_id bigint, message_id bigint, user_id string, track_key string, "
        "playlist_id string, delay_seconds bigint"
    )
    return KeyedTable(spark, path, schema, ["command_id"])


def start_prompted_additions(
    messages: DataFrame,
    table: KeyedTable,
    schedule: Schedule,
    commands: DataFrame,
    within_seconds: int = 600,
) -> StreamingQuery:
    """Match playlist additions to the user's latest play of that track in the preceding ``within_seconds``.

    This is an as-of join of the two streams. An interval join would pair every addition with every
    recent play of a track on repeat. Instead, both streams are appended to one timeline, stored with
    the table, and each addition looks up the previous play. A late-arriving play corrects the match.
    """
    timeline = AppendTable(
        table.spark,
        f"{table.path}/timeline",
        _PLAY_OR_ADDITION_SCHEMA,
        lookup_by=USER_TRACK_KEYS,
    )
    max_delay_micros = within_seconds * _MICROS_PER_SECOND

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = batch_df.groupBy(*batch_df.drop("message_id").columns).agg(
            F.min("message_id").alias("message_id")
        )
        timeline.append(events, batch_id)
        min_micros, max_micros = batch_df.agg(F.min("micros"), F.max("micros")).first()
        candidates = timeline.lookup(
            batch_df,
            within=F.col("micros").between(
                min_micros - max_delay_micros, max_micros + max_delay_micros
            ),
        )
        table.upsert(
            _match_latest_prior_play(candidates, max_delay_micros).filter(
                F.col("micros") >= min_micros
            ),
            batch_id,
        )

    plays = messages.select(
        *USER_TRACK_KEYS, F.unix_micros("send_time").alias("micros"), "message_id"
    )
    additions = commands.filter(F.col("op") == "append").select(
        *USER_TRACK_KEYS,
        F.unix_micros("issued_at").alias("micros"),
        "command_id",
        "playlist_id",
    )
    return start_foreach_batch(
        union_all(plays, additions).dropna(subset=[*USER_TRACK_KEYS, "micros"]),
        upsert_batch,
        table,
        schedule,
    )


def _match_latest_prior_play(events: DataFrame, max_delay_micros: int) -> DataFrame:
    # On timestamp ties, plays sort first (null command ID), and the play with the lowest message ID is last among them.
    ordered = OrderedGroups.of(
        events.withColumn("tie", -F.col("message_id")),
        USER_TRACK_KEYS,
        ["micros", "command_id", "tie"],
    )
    play = F.when(F.isnotnull("message_id"), F.struct("micros", "message_id"))
    delay = F.col("micros") - F.col("play.micros")
    matched = ordered.with_previous("play", play).rows.filter(
        F.isnotnull("command_id") & (delay <= max_delay_micros)
    )
    return matched.select(
        "command_id",
        "play.message_id",
        *USER_TRACK_KEYS,
        "playlist_id",
        "micros",
        F.floor(delay / _MICROS_PER_SECOND).alias("delay_seconds"),
    ).distinct()
