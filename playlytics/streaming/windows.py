"""Sliding event-time windows over message send time."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.functions.times import format_timestamp


@dataclass(frozen=True)
class SlidingWindows:
    """End-exclusive windows of length ``size`` that start every ``slide``.

    In a streaming query, a window closes and its state is evicted once a message sent more than
    ``lateness`` after its end has been seen. A late message still counts in any of its open windows.
    """

    size: str = "5 minutes"
    slide: str = "1 minute"
    lateness: str = "1 minute"

    def aggregate(
        self, messages: DataFrame, keys: list[str], *aggregates: Column
    ) -> DataFrame:
        """Aggregate decoded batch or streaming messages by key and window. Window bounds are returned as strings."""
        bounds = [
            format_timestamp(f"window.{bound}").alias(f"window_{bound}")
            for bound in ("start", "end")
        ]
        return (
            messages.filter(F.isnotnull("send_time"))
            .withWatermark("send_time", self.lateness)
            # Group by the keys first because Spark sorts strings much faster than the window struct.
            .groupBy(*keys, F.window("send_time", self.size, self.slide))
            .agg(*aggregates)
            .select(*bounds, "*")
            .drop("window")
        )
