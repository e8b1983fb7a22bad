"""Serialize and deserialize play messages: JSON objects with six string fields, keyed by user ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.functions.times import format_timestamp, parse_timestamp
from playlytics.operators.frames import with_column_once
from playlytics.operators.json_objects import (
    protect_numbers,
    restore_numbers,
    with_parsed_object,
)
from playlytics.schemas import (
    PLAY_MESSAGE,
    WireNames,
    resolve_wire_names,
    string_schema,
)


def encode_messages(
    plays: DataFrame, sent_at: Column | None = None, wire_names: WireNames = None
) -> DataFrame:
    """Add binary ``msg_key`` and ``msg_value`` columns. The ``sent_at`` timestamp defaults to the current time."""
    timestamped = plays.withColumn(
        "sent_at",
        format_timestamp(F.current_timestamp() if sent_at is None else sent_at),
    )
    field_mapping = resolve_wire_names(PLAY_MESSAGE.names, wire_names)
    fields = [
        F.coalesce(name, F.lit("")).alias(wire_name)
        for name, wire_name in field_mapping.items()
    ]
    return timestamped.select(
        *plays.columns,
        F.col("user_id").cast("binary").alias("msg_key"),
        F.to_json(F.struct(*fields)).cast("binary").alias("msg_value"),
    )


def decode_messages(records: DataFrame, wire_names: WireNames = None) -> DataFrame:
    """Parse batch or streaming topic records, adding ``readable``, the six message fields and ``send_time``.

    Records that are not a single complete UTF-8 JSON object are kept, with all message fields null.
    Non-string values are returned as JSON text, with numbers in their original formatting.
    """
    field_mapping = resolve_wire_names(PLAY_MESSAGE.names, wire_names)
    decoded = with_column_once(
        records, "_text", protect_numbers(F.col("msg_value").cast("string"))
    )
    parsed = with_parsed_object(
        decoded, "_object", F.col("_text"), string_schema(*field_mapping.values())
    )
    return parsed.select(
        *records.columns,
        F.isnotnull("_object").alias("readable"),
        *[
            restore_numbers(F.col("_object")[wire_name]).alias(name)
            for name, wire_name in field_mapping.items()
        ],
    ).withColumn("send_time", parse_timestamp("sent_at"))
