"""Message stream ingestion: monitoring, archiving, deduplication and new track detection.

None of these jobs drops late messages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlytics.functions.text import is_non_empty
from playlytics.functions.times import format_epoch_second, to_utc_date
from playlytics.operators.catalog import first_spelling
from playlytics.operators.frames import union_all
from playlytics.operators.plays import PLAY_KEY_COLUMNS, filter_named_plays
from playlytics.schemas import CATALOG, PLAY_MESSAGE, TOPIC_RECORD, string_columns
from playlytics.sources.batched import AppendTable, KeyedTable
from playlytics.streaming.runner import Schedule, start_foreach_batch

_MESSAGE_ARCHIVE_SCHEMA = f"{TOPIC_RECORD}, {string_columns(*PLAY_MESSAGE.names)}, status string, shelf string, play_date date"


def open_feed_health(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of ``start_feed_health``."""
    metrics_schema = "messages bigint, unreadable bigint, bad_time bigint, late bigint, max_delay_ms bigint"
    return KeyedTable(
        spark, path, f"minute_start string, {metrics_schema}", ["minute_start"]
    )


def start_feed_health(
    messages: DataFrame, table: KeyedTable, schedule: Schedule, late_ms: int = 60_000
) -> StreamingQuery:
    """Maintain volume, error and latency metrics per arrival minute. State holds one row per minute."""
    arrival_minute = F.floor(F.unix_seconds("arrived_at") / 60) * 60
    delay_ms = F.unix_millis("arrived_at") - F.unix_millis("send_time")
    minute_metrics = messages.groupBy(arrival_minute.alias("minute")).agg(
        F.count("*").alias("messages"),
        F.count_if(~F.col("readable")).alias("unreadable"),
        F.count_if(F.col("readable") & F.isnull("send_time")).alias("bad_time"),
        F.count_if(delay_ms > late_ms).alias("late"),
        F.max(delay_ms).alias("max_delay_ms"),
    )
    health_df = minute_metrics.withColumn(
        "minute_start", format_epoch_second(F.col("minute"))
    )
    return start_foreach_batch(health_df, table.upsert, table, schedule)


def start_message_archive(
    messages: DataFrame, path: str, schedule: Schedule, writers: int = 4
) -> StreamingQuery:
    """Land every message exactly once, below ``shelf=archive`` by play date or below ``shelf=quarantine``.

    The archive has the decoded plays; the quarantine has the bytes, with the reason as ``status``.
    Both are one file sink, so a batch appears in both or in neither. It adds at most ``writers``
    files to a folder; raise that until each of them keeps up with its share of the current day.
    """
    status = (
        F.when(~F.col("readable"), "unreadable")
        .when(~is_non_empty("user_id"), "no_user")
        .when(~is_non_empty("track_key"), "no_key")
        .when(F.isnull("play_date"), "bad_time")
        .otherwise("archived")
    )
    is_valid = F.col("status") == "archived"
    routed_df = (
        messages.withColumn("play_date", to_utc_date("played_at"))
        .withColumn("status", status)
        .select(
            "message_id",
            "arrived_at",
            "status",
            F.when(is_valid, "archive").otherwise("quarantine").alias("shelf"),
            *[
                F.when(~is_valid, F.col(name)).alias(name)
                for name in ("msg_key", "msg_value")
            ],
            *[
                F.when(is_valid, F.col(name)).alias(name)
                for name in (*PLAY_MESSAGE.names, "play_date")
            ],
        )
    )
    repartitioned_df = routed_df.repartition(
        "shelf", "play_date", F.pmod(F.xxhash64("message_id"), writers)
    )
    writer = (
        repartitioned_df.writeStream.format("parquet")
        .partitionBy("shelf", "play_date")
        .option("path", path)
    )
    return schedule.start(messages.sparkSession, writer)


def read_message_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all messages committed by ``start_message_archive``, including quarantined ones."""
    return spark.read.schema(_MESSAGE_ARCHIVE_SCHEMA).parquet(path)


def open_distinct_plays(spark: SparkSession, path: str) -> AppendTable:
    """Open the output table of ``start_distinct_plays``."""
    details_schema = (
        "message_id bigint, sent_at string, artist_name string, track_name string"
    )
    return AppendTable(
        spark, path, f"{string_columns(*PLAY_KEY_COLUMNS)}, {details_schema}"
    )


def start_distinct_plays(
    messages: DataFrame, table: AppendTable, schedule: Schedule
) -> StreamingQuery:
    """Deduplicate and append plays, regardless of how far apart the duplicates arrive.

    Spark's state store tracks every play, so a batch never reads the table. A play is new if all its
    occurrences have the same batch timestamp; the one with the lowest ``message_id`` is written.
    """
    plays = messages.dropna(subset=PLAY_KEY_COLUMNS).select(*table.schema.names)
    first_record = F.min_by(
        F.struct(*plays.drop(*PLAY_KEY_COLUMNS).columns), "message_id"
    )
    grouped_plays = plays.withColumn("batch_time", F.current_timestamp()).groupBy(
        *PLAY_KEY_COLUMNS
    )
    distinct_plays = grouped_plays.agg(
        first_record.alias("first"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )
    return start_foreach_batch(
        distinct_plays.filter("is_new").select(*PLAY_KEY_COLUMNS, "first.*"),
        table.append,
        table,
        schedule,
    )


class LiveCatalog:
    """A base catalog and the first-seen track spellings from the stream, stored separately and merged on read."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        candidate_schema = f"{CATALOG}, message_id bigint, arrived_at timestamp"
        self.stored = AppendTable(spark, f"{path}/stored", CATALOG)
        self.streamed = KeyedTable(
            spark, f"{path}/streamed", candidate_schema, ["track_key"]
        )

    def read(self) -> DataFrame:
        """Return one row per track. ``message_id`` is set only for tracks added by the stream."""
        base_catalog = self.stored.read()
        return union_all(
            base_catalog,
            self.streamed.read().join(base_catalog, "track_key", "left_anti"),
        )


def open_live_catalog(spark: SparkSession, path: str) -> LiveCatalog:
    """Open the output table of ``start_new_tracks``."""
    return LiveCatalog(spark, path)


def start_new_tracks(
    messages: DataFrame, table: LiveCatalog, schedule: Schedule, catalog: DataFrame
) -> StreamingQuery:
    """Add each unknown track to the catalog, using the spelling from its earliest message.

    ``catalog`` is read only on the first start, and its entries never change. The earliest spellings
    are kept in Spark's state store, so a batch upserts the affected keys without reading the table.
    """
    arrival_order = F.struct("arrived_at", "message_id")
    candidates = first_spelling(
        filter_named_plays(messages), arrival_order, first=F.min(arrival_order)
    ).select("*", "first.*")
    table.stored.seed(catalog)
    return start_foreach_batch(
        candidates, table.streamed.upsert, table.streamed, schedule
    )
