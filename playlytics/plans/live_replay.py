"""End-to-end streaming replay: publish the live slice while a streaming query aggregates it."""

import datetime
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from playlytics.functions.times import row_processing_time, to_epoch_second
from playlytics.operators.frames import total
from playlytics.operators.messages import decode_messages, encode_messages
from playlytics.operators.ranking import with_row_number
from playlytics.plans.reports import log_report
from playlytics.schemas import WireNames
from playlytics.sources.batched import KeyedTable
from playlytics.sources.play_files import Files, read_strict
from playlytics.sources.tables import DocumentTable
from playlytics.sources.topics import MESSAGES_PER_WAVE, Topic
from playlytics.streaming.live_counts import start_live_counts
from playlytics.streaming.runner import Schedule
from playlytics.streaming.windows import SlidingWindows
from playlytics.workspace import materialize_with, scratch_scope

_WINDOWS_PER_MESSAGE = 5
_LATENESS_SECONDS = 60
_WINDOWS = SlidingWindows(
    f"{_WINDOWS_PER_MESSAGE} minutes", "1 minute", f"{_LATENESS_SECONDS} seconds"
)

# Use a short trigger interval because the publisher blocks on the query after every batch.
_TRIGGER_INTERVAL = "200 milliseconds"


@dataclass(frozen=True)
class ReplaySettings:
    """Message timestamp and batch size settings. Publishing is not throttled to match the timestamps.

    Given a ``start`` such as ``2025-03-10T18:00:00Z``, the send time advances by one second every
    ``rate`` messages. Otherwise, each message is stamped with the wall-clock time when it is sent.
    """

    start: str | None = None
    rate: float = 20
    wave_size: int = MESSAGES_PER_WAVE

    def __post_init__(self) -> None:
        if self.rate <= 0 or self.wave_size < 1:
            raise ValueError("The rate and the wave size must be positive")

    def first_second(self) -> int:
        """Return the earliest send time in epoch seconds."""
        if self.start is None:
            return int(datetime.datetime.now(datetime.UTC).timestamp())
        return int(
            datetime.datetime.strptime(self.start, "%Y-%m-%dT%H:%M:%S%z").timestamp()
        )

    def send_time(self, position: Column) -> Column:
        """Return the send timestamp of the message at the zero-based ``position``."""
        if self.start is None:
            return row_processing_time()
        return F.timestamp_seconds(self.first_second() + F.floor(position / self.rate))

    def wave_for(self, topic: Topic) -> int:
        """Return a publish batch size that keeps the watermark from closing the windows of in-flight messages.

        If the query can read a partial batch, the batch must not span more than the allowed lateness.
        """
        if topic.publishes_at_once:
            return self.wave_size
        return min(self.wave_size, max(1, int(self.rate * _LATENESS_SECONDS)))


@dataclass(frozen=True)
class ReplayReport:
    """Number of messages published and number added to the stored counts."""

    messages_sent: int
    messages_counted: int


@scratch_scope()
def replay_live_slice(
    spark: SparkSession,
    live_path: Files,
    topic: Topic,
    table: KeyedTable | DocumentTable,
    checkpoint: str,
    pace: ReplaySettings = ReplaySettings(),
    wire_names: WireNames = None,
) -> ReplayReport:
    """Start the live counts query, publish one message per valid line, and wait until all are counted in ``table``.

    Messages are published in batches, in line order. Each batch is processed before the next is sent
    to avoid late data; the job fails if the stored counts still fall short. Replaying into the same
    table adds to its counts, and is rejected if it would start before the table's latest window start.
    """
    numbered_df = with_row_number(
        read_strict(spark, live_path), ["line_no"], "place", start=0
    )
    plays_df, metrics = materialize_with(numbered_df, messages=F.count("*"))
    message_count = metrics["messages"]
    batch_size = pace.wave_for(topic)
    position = F.col("place")
    encode = partial(
        encode_messages, sent_at=pace.send_time(position), wire_names=wire_names
    )

    messages = decode_messages(topic.subscribe(), wire_names)
    query = start_live_counts(
        messages, table, Schedule(checkpoint, _TRIGGER_INTERVAL), _WINDOWS
    )
    try:
        # This also pins the starting offsets for a new subscriber.
        query.processAllAvailable()
        initial_play_count, latest_window_start = _stored(table)
        if (
            latest_window_start is not None
            and pace.first_second() < latest_window_start
        ):
            raise ValueError(
                "The replay would start in windows that the stream has already closed"
            )
        for start in range(0, message_count, batch_size):
            with scratch_scope():
                topic.publish(
                    plays_df.filter(position.between(start, start + batch_size - 1)),
                    "place",
                    encode,
                )
            query.processAllAvailable()
    finally:
        query.stop()

    processed_count = (_stored(table)[0] - initial_play_count) // _WINDOWS_PER_MESSAGE
    if processed_count < message_count:
        raise RuntimeError(
            f"{message_count} messages were sent, but the stored counts grew by only {processed_count}"
        )
    return log_report(ReplayReport(message_count, processed_count))


def _stored(table: KeyedTable | DocumentTable) -> tuple[int, int | None]:
    """Return the sum of the table's play counts and its latest window start in epoch seconds."""
    counts_df = table.read()
    # An empty collection has no columns.
    if not counts_df.columns:
        return 0, None
    return tuple(
        counts_df.agg(total("plays"), to_epoch_second(F.max("window_start"))).first()
    )
