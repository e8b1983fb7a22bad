"""Batch jobs that write, verify and append to the play archive."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.operators.frames import filter_by_keys
from playlytics.operators.lines import is_line_serializable
from playlytics.operators.plays import PLAY_KEY_COLUMNS, deduplicate_plays
from playlytics.operators.quality import profile_columns, fingerprint
from playlytics.plans.reports import log_report
from playlytics.schemas import PLAY_COLUMNS
from playlytics.sources.batched import AppendTable
from playlytics.sources.play_files import read_lines, read_untyped, write_history
from playlytics.workspace import materialize, scratch_scope

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ArchiveReport:
    """Counts of plays written as lines and of plays skipped because they could not be serialized."""

    lines_written: int
    left_out: int


def archive_history(
    plays: DataFrame, path: str, compression: str | None = None
) -> ArchiveReport:
    """Overwrite the text archive with the plays in ``seq`` order, skipping any with a tab or line break in a field."""
    lines_written = write_history(
        plays.filter(is_line_serializable()), path, order="seq", compression=compression
    )
    return log_report(ArchiveReport(lines_written, plays.count() - lines_written))


def verify_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``line_count`` and ``fingerprint`` of text files, independent of line order and file splits."""
    lines = read_lines(spark, path, ordered=False)
    return lines.agg(
        F.count("*").alias("line_count"), fingerprint("line").alias("fingerprint")
    )


def inspect_archive(spark: SparkSession, path: str, preview_rows: int = 3) -> DataFrame:
    """Smoke-test files with an unknown schema: log a few rows and profile the completeness of each column."""
    df = read_untyped(spark, path)
    _log.info("Preview of %s: %s", path, [tuple(row) for row in df.take(preview_rows)])
    return profile_columns(df)


def open_merged_archive(spark: SparkSession, path: str) -> AppendTable:
    """Open the deduplicated play archive. ``source`` and ``source_no`` record the origin of each retained row."""
    return AppendTable(spark, path, f"source string, source_no bigint, {PLAY_COLUMNS}")


@scratch_scope()
def merge_live_into_history(
    history: DataFrame, live: DataFrame, archive: AppendTable
) -> None:
    """Append the live plays that are not yet in the archive. ``history`` is read only to seed a new archive.

    The append is atomic, so the merge is safe to interrupt or rerun.
    """
    archive.seed(_deduplicate_with_source(history, "history"))
    incoming = materialize(_deduplicate_with_source(live, "live"))
    # Semi-join first so that the archive is scanned without a shuffle when the live slice is small enough to broadcast.
    existing_keys = filter_by_keys(
        archive.read().select(*PLAY_KEY_COLUMNS),
        incoming.select(*PLAY_KEY_COLUMNS),
        "left_semi",
    )
    archive.append(filter_by_keys(incoming, existing_keys, "left_anti"))


def _deduplicate_with_source(plays: DataFrame, source: str) -> DataFrame:
    return deduplicate_plays(plays, "seq").withColumns(
        {"source": F.lit(source), "source_no": F.col("seq")}
    )
