"""Replay an archived topic to a stream in its original arrival order."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.sources.topics import FolderTopic


def replay_by_period(
    records: DataFrame, topic: FolderTopic, period_seconds: int = 1800
) -> Iterator[int]:
    """Publish records one arrival period at a time, yielding each period's start in epoch seconds.

    Running a stream once after each delivery reproduces the original late arrivals. Only the list
    of periods is collected, and each delivery's time filter is pushed down to the scan.
    """
    period = F.floor(F.unix_seconds("arrived_at") / period_seconds) * period_seconds
    for (start,) in sorted(records.select(period).distinct().collect()):
        start_ts, end_ts = (
            F.timestamp_seconds(F.lit(seconds))
            for seconds in (start, start + period_seconds)
        )
        topic.deliver(
            records.filter(
                (F.col("arrived_at") >= start_ts) & (F.col("arrived_at") < end_ts)
            )
        )
        yield start
