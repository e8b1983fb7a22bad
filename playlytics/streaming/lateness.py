"""Measure the impact of late messages on the live counts, offline, using the archived topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlytics.operators.frames import merge_counts, total
from playlytics.streaming.windows import SlidingWindows
from playlytics.workspace import materialize


def compute_live_count_drift(
    live_counts: DataFrame,
    messages: DataFrame,
    windows: SlidingWindows = SlidingWindows(),
) -> DataFrame:
    """Reconcile ``live_counts`` against a batch recount of all decoded messages, per window.

    The watermark applies only to the stream, so ``missing_plays`` counts the plays dropped as late.
    """
    expected_counts = windows.aggregate(
        messages, ["track_key"], F.count("*").alias("plays")
    ).drop("window_end")
    stored_counts = live_counts.select(
        "window_start", "track_key", F.col("plays").alias("stored_plays")
    )
    missing_plays = F.col("plays") - F.col("stored_plays")
    return (
        merge_counts(["window_start", "track_key"], expected_counts, stored_counts)
        .groupBy("window_start")
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("stored_plays").alias("stored_plays"),
            F.sum(missing_plays).alias("missing_plays"),
            F.count_if(missing_plays != 0).alias("tracks_affected"),
        )
    )


def lateness_losses(
    messages: DataFrame,
    watermark_delays: Sequence[int] = (0, 1, 2, 5, 15, 30, 60),
    batch_seconds: int = 10,
    window_minutes: int = 5,
) -> DataFrame:
    """Count the messages that would miss their windows for each watermark delay, given in minutes.

    Windows slide by one minute. A message is ``late`` if its first window has closed when its batch
    runs, and ``lost`` if its last window has. The watermark follows the maximum send time of all
    earlier batches, so a single player whose clock runs ahead makes many other messages late.
    """
    send_seconds = F.unix_seconds("send_time")
    batch_index = F.floor(F.unix_seconds("arrived_at") / batch_seconds)
    send_minute = F.floor(send_seconds / 60)
    message_counts = materialize(
        messages.filter(F.isnotnull("send_time"))
        .groupBy(batch_index.alias("batch"), send_minute.alias("minute"))
        .agg(F.count("*").alias("messages"))
    )
    # This unpartitioned window has one row per batch, so its size is bounded by the time range, not message volume.
    earlier_batches = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    max_event_times = message_counts.groupBy("batch").agg(
        F.max(F.max("minute")).over(earlier_batches).alias("clock")
    )
    closed_windows = F.col("clock") - F.col("lateness_minutes") - F.col("minute")
    return (
        message_counts.join(max_event_times, "batch")
        .withColumn("lateness_minutes", F.explode(F.lit(list(watermark_delays))))
        .groupBy("lateness_minutes")
        .agg(
            F.sum("messages").alias("messages"),
            total(F.when(closed_windows >= 1, F.col("messages"))).alias("late"),
            total(F.when(closed_windows >= window_minutes, F.col("messages"))).alias(
                "lost"
            ),
        )
    )
