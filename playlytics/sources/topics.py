"""Topics of keyed messages, backed by Kafka or emulated with a Parquet directory.

Both expose the columns ``message_id``, ``arrived_at``, ``msg_key`` and ``msg_value``.
"""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import ClassVar
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics import filesystem
from playlytics.operators.ranking import with_row_number
from playlytics.schemas import TOPIC_RECORD
from playlytics.workspace import observe_metrics

KAFKA_FORMAT = "kafka"
MESSAGES_PER_WAVE = 20_000_000

# A Kafka record's ID packs its partition into the high bits and its offset into this many low bits.
_OFFSET_BITS = 48

# Adds the ``msg_key`` and ``msg_value`` columns at send time.
Encoder = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. A new subscriber starts with the existing files."""

    publishes_at_once: ClassVar[bool] = True

    spark: SparkSession
    path: str

    def subscribe(self) -> DataFrame:
        """Read the records as a stream."""
        filesystem.make_folder(self.spark, self.path)
        return self.spark.readStream.schema(TOPIC_RECORD).parquet(
            self.path, recursiveFileLookup=True
        )

    def read(self) -> DataFrame:
        """Read all records written so far."""
        filesystem.make_folder(self.spark, self.path)
        return self.spark.read.schema(TOPIC_RECORD).parquet(
            self.path, recursiveFileLookup=True
        )

    def publish(
        self, messages: DataFrame, order: str, encode: Encoder = lambda rows: rows
    ) -> int:
        """Append messages with IDs that increase with the ``order`` column. Return the number sent.

        Messages are written to a hidden staging directory, which is then renamed. On file systems with
        atomic renames, a subscriber therefore never sees later messages without the earlier ones.
        """
        first_id = (
            self.read().agg(F.coalesce(F.max("message_id") + 1, F.lit(0))).scalar()
        )
        records = encode(messages.orderBy(order)).select(
            (first_id + F.monotonically_increasing_id()).alias("message_id"),
            F.current_timestamp().alias("arrived_at"),
            "msg_key",
            "msg_value",
        )
        records, observation = observe_metrics(records, messages=F.count("*"))
        staging_dir = filesystem.TemporaryFolder(
            self.spark, self.path, prefix="_pending"
        )
        records.write.mode("append").parquet(staging_dir.path)
        staging_dir.keep_as(f"{self.path}/published-{uuid.uuid4().hex}")
        return observation.get["messages"]

    def deliver(self, records: DataFrame) -> None:
        """Append records that already have IDs and arrival times."""
        records.write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath and passes ``options`` to it."""

    publishes_at_once: ClassVar[bool] = False

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def subscribe(self) -> DataFrame:
        """Read the records as a stream. A new subscriber starts at the latest offset."""
        options = self._with_options(subscribe=self.name, startingOffsets="latest")
        return from_kafka_rows(
            self.spark.readStream.load(format=KAFKA_FORMAT, **options)
        )

    def read(self) -> DataFrame:
        """Read all records still retained by the broker."""
        return from_kafka_rows(
            self.spark.read.load(
                format=KAFKA_FORMAT, **self._with_options(subscribe=self.name)
            )
        )

    def publish(
        self, messages: DataFrame, order: str, encode: Encoder = lambda rows: rows
    ) -> int:
        """Publish messages, sorted by the ``order`` column within each key. Return the number sent.

        Kafka only preserves order per producer, so a key's messages cannot be sent from concurrent
        tasks. They are sent in sequential batches instead, which limits both the load a hot key puts on
        one task and the duplicates caused by a task retry. Each batch is encoded as it is sent,
        so its send time is current.
        """
        numbered_messages = with_row_number(messages, [order], "place", start=0)
        num_messages = numbered_messages.count()
        for batch_start in range(0, num_messages, MESSAGES_PER_WAVE):
            batch_df = encode(
                numbered_messages.filter(
                    F.col("place").between(
                        batch_start, batch_start + MESSAGES_PER_WAVE - 1
                    )
                )
            )
            records = (
                batch_df.repartition("msg_key")
                .sortWithinPartitions("place")
                .select("msg_key", "msg_value")
            )
            writer = (
                records.toDF("key", "value").write.format(KAFKA_FORMAT).mode("append")
            )
            writer.save(**self._with_options(topic=self.name))
        return num_messages

    def _with_options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


Topic = FolderTopic | KafkaTopic


def from_kafka_rows(rows: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to topic records."""
    return rows.select(
        (
            F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
            + F.col("offset")
        ).alias("message_id"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open the topic at a ``kafka://host:port/name?option=value`` URI or a directory path."""
    parts = urlsplit(address)
    if parts.scheme == "kafka":
        return KafkaTopic(
            spark, parts.netloc, parts.path.lstrip("/"), dict(parse_qsl(parts.query))
        )
    return FolderTopic(spark, address)
