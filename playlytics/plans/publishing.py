"""Publish the live slice to the plays topic."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from playlytics.operators.messages import encode_messages
from playlytics.plans.reports import log_report
from playlytics.schemas import WireNames
from playlytics.sources.play_files import Files, read_strict
from playlytics.sources.topics import Topic


@dataclass(frozen=True)
class PublishReport:
    """Number of messages published to the topic."""

    messages_sent: int


def publish_live_plays(
    spark: SparkSession,
    live_path: Files,
    topic: Topic,
    limit: int | None = None,
    wire_names: WireNames = None,
) -> PublishReport:
    """Publish one message per well-formed line, preserving line order per listener. Use ``limit`` for test runs."""
    plays = read_strict(spark, live_path)
    if limit:
        plays = plays.orderBy("line_no").limit(limit)
    return log_report(
        PublishReport(
            topic.publish(
                plays, "line_no", partial(encode_messages, wire_names=wire_names)
            )
        )
    )
