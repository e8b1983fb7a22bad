"""Real-time windowed aggregations over the message stream: play counts, leaderboards and alerts."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlytics.functions.times import format_epoch_second, to_epoch_second
from playlytics.operators.frames import union_all
from playlytics.operators.ranking import top_n, top_n_per_group
from playlytics.operators.sketches import distinct_sketch
from playlytics.schemas import CATALOG, WireNames
from playlytics.sources.batched import KeyedTable, open_keyed_table
from playlytics.sources.tables import DocumentTable
from playlytics.streaming.runner import BatchHandler, Schedule, start_foreach_batch
from playlytics.streaming.windows import SlidingWindows

_log = logging.getLogger(__name__)


def sliding_counts(
    messages: DataFrame, windows: SlidingWindows = SlidingWindows()
) -> DataFrame:
    """Count plays per window and track, taking the artist and track names from the same message."""
    names = F.min(F.struct("artist_name", "track_name")).alias("names")
    counts = windows.aggregate(
        messages, ["track_key"], names, F.count("*").alias("plays")
    )
    return counts.select("window_start", "window_end", "track_key", "names.*", "plays")


def get_batch_top_counts(batch_df: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` counts updated in a batch, with the batch's row count in ``changed_rows``."""
    leaders = top_n(batch_df, [F.desc("plays"), "window_start", "track_key"], n)
    return leaders.withColumn("changed_rows", batch_df.agg(F.count("*")).scalar())


def log_leaders(leaders: DataFrame, batch_id: int) -> None:
    """Log a batch's top counts if INFO logging is enabled."""
    if _log.isEnabledFor(logging.INFO):
        _log.info("Batch %d: %s", batch_id, [row.asDict() for row in leaders.collect()])


def open_live_counts(
    spark: SparkSession, address: str, wire_names: WireNames = None
) -> KeyedTable | DocumentTable:
    """Open the output table of ``start_live_counts``."""
    schema = f"window_start string, window_end string, {CATALOG}, plays bigint"
    return open_keyed_table(
        spark, address, schema, ["window_start", "track_key"], wire_names
    )


def start_live_counts(
    messages: DataFrame,
    table: KeyedTable | DocumentTable,
    schedule: Schedule,
    windows: SlidingWindows = SlidingWindows(),
    report: BatchHandler = log_leaders,
) -> StreamingQuery:
    """Maintain play counts per window and track, and pass each batch's top counts to ``report``.

    Each batch upserts the running totals of the updated rows, so the write is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, batch_id)
        report(get_batch_top_counts(batch_df), batch_id)

    return start_foreach_batch(
        sliding_counts(messages, windows), upsert_batch, table, schedule
    )


def open_leaderboard(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of ``start_leaderboard``."""
    schema = "window_start string, rank int, track_key string, plays bigint"
    return KeyedTable(
        spark, path, schema, ["window_start", "rank"], lookup_by=["window_start"]
    )


def start_leaderboard(
    messages: DataFrame,
    table: KeyedTable,
    schedule: Schedule,
    windows: SlidingWindows = SlidingWindows(),
    n: int = 3,
) -> StreamingQuery:
    """Maintain the ``n`` most played tracks per window.

    Counts only increase, so only a window's previous top ``n`` and its updated tracks need to be ranked.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_open_window = (
            F.col("window_start") >= batch_df.agg(F.min("window_start")).first()[0]
        )
        candidates = union_all(batch_df, table.lookup(batch_df, within=is_open_window))
        latest_counts = candidates.groupBy("window_start", "track_key").agg(
            F.max("plays").alias("plays")
        )
        table.upsert(
            top_n_per_group(
                latest_counts, "window_start", [F.desc("plays"), "track_key"], n
            ),
            batch_id,
        )

    counts = windows.aggregate(
        messages.filter(F.isnotnull("track_key")),
        ["track_key"],
        F.count("*").alias("plays"),
    )
    return start_foreach_batch(counts, upsert_batch, table, schedule)


def open_live_audience(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of ``start_live_audience``."""
    schema = "window_start string, plays bigint, listeners bigint, tracks bigint"
    return KeyedTable(spark, path, schema, ["window_start"])


def start_live_audience(
    messages: DataFrame,
    table: KeyedTable,
    schedule: Schedule,
    windows: SlidingWindows = SlidingWindows(),
) -> StreamingQuery:
    """Maintain play counts and approximate distinct listener and track counts per window.

    Each window keeps two Theta sketches in state.
    """
    audience = windows.aggregate(
        messages,
        [],
        F.count("*").alias("plays"),
        F.theta_sketch_estimate(distinct_sketch("user_id")).alias("listeners"),
        F.theta_sketch_estimate(distinct_sketch("track_key")).alias("tracks"),
    )
    return start_foreach_batch(audience, table.upsert, table, schedule)


def open_surge_alerts(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of ``start_surge_alerts``."""
    schema = (
        "window_start string, track_key string, plays bigint, previous_plays bigint"
    )
    return KeyedTable(spark, path, schema, ["window_start", "track_key"])


def start_surge_alerts(
    messages: DataFrame,
    table: KeyedTable,
    schedule: Schedule,
    min_plays: int = 3,
    factor: float = 3,
    period_seconds: int = 300,
    lateness: str = "1 hour",
) -> StreamingQuery:
    """Maintain an alert per track and period whose count reaches ``min_plays`` and ``factor`` times the previous one.

    Each window spans two consecutive periods, so one state row holds both counts. An alert is deleted
    if late messages raise the previous period's count enough to invalidate it. A period's state is evicted
    ``lateness`` after it ends, and further messages for it are dropped; see ``await_and_log_late_rows``.
    """
    windows = SlidingWindows(
        f"{2 * period_seconds} seconds", f"{period_seconds} seconds", lateness
    )

    def is_even_period(epoch_seconds: Column) -> Column:
        return F.pmod(epoch_seconds, 2 * period_seconds) < period_seconds

    counts = windows.aggregate(
        messages.filter(F.isnotnull("track_key")),
        ["track_key"],
        F.count("*").alias("both"),
        F.count_if(is_even_period(F.unix_seconds("send_time"))).alias("even"),
    )
    period_start = to_epoch_second("window_start") + period_seconds
    current_plays = F.when(is_even_period(period_start), F.col("even")).otherwise(
        F.col("both") - F.col("even")
    )
    period_counts = counts.select(
        format_epoch_second(period_start).alias("window_start"),
        "track_key",
        current_plays.alias("plays"),
        (F.col("both") - current_plays).alias("previous_plays"),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            batch_df,
            batch_id,
            delete_if=F.col("plays") < factor * F.col("previous_plays"),
        )

    return start_foreach_batch(
        period_counts.filter(F.col("plays") >= max(min_plays, 1)),
        upsert_batch,
        table,
        schedule,
    )
