"""Parse a raw listening log into plays with track keys and split them at the cutoff."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.operators.charts import plays_per_user
from playlytics.operators.cohort import (
    CohortRule,
    cohort_plays,
    draw_cohort,
    user_lines,
)
from playlytics.operators.frames import union_all
from playlytics.operators.lines import parse_strict, split_lines
from playlytics.operators.plays import (
    sort_chronologically,
    split_label,
    split_at_cutoff,
    with_track_key,
)
from playlytics.plans.reports import log_report
from playlytics.schemas import CUTOFF, KEYED_PLAY, PLAY_COLUMNS, RAW_PLAY
from playlytics.session import run_concurrently
from playlytics.sources.play_files import Files, read_lines, write_history
from playlytics.sources.tables import ParquetTable, Table
from playlytics.workspace import (
    materialize,
    materialize_with,
    observe_metrics,
    scratch_scope,
)

_INGESTED_SCHEMA = f"line_no bigint, field_count int, {PLAY_COLUMNS}, status string"


@dataclass(frozen=True)
class CohortReport:
    """User counts from cohort sampling, and the cohort's play counts on each side of the cutoff."""

    users_seen: int
    users_eligible: int
    users_drawn: int
    history_lines: int
    live_lines: int


@dataclass(frozen=True)
class IngestReport:
    """Line counts of an ingested log by status."""

    history_lines: int
    live_lines: int
    rejected_lines: int


@scratch_scope()
def prepare_cohort_archives(
    spark: SparkSession,
    log_path: Files,
    history_path: str,
    live_path: str,
    rule: CohortRule = CohortRule(),
    cutoff: str = CUTOFF,
    members: Table | None = None,
) -> CohortReport:
    """Sample a cohort and overwrite two play files: its history in log order and its live slice in time order.

    If ``members`` is given, it is overwritten with the sampled users.
    """
    activity_df, metrics = materialize_with(
        plays_per_user(user_lines(read_lines(spark, log_path, ordered=False))),
        seen=F.count("*"),
        eligible=F.count_if(F.col("plays") >= rule.min_plays),
    )
    cohort = draw_cohort(activity_df, rule)
    if members:
        members.replace(cohort)
    plays = extract_cohort_plays(read_lines(spark, log_path), cohort)
    history, live = split_at_cutoff(materialize(with_track_key(plays)), cutoff)
    line_counts = run_concurrently(
        lambda: write_history(history.orderBy("line_no"), history_path),
        lambda: write_history(sort_chronologically(live, "line_no"), live_path),
    )
    return log_report(
        CohortReport(
            metrics["seen"],
            metrics["eligible"],
            min(metrics["eligible"], rule.size),
            *line_counts,
        )
    )


def extract_cohort_plays(lines: DataFrame, cohort: DataFrame) -> DataFrame:
    """Parse the cohort's well-formed lines into plays. Other users' lines are filtered out before parsing."""
    return parse_strict(
        cohort_plays(user_lines(lines), cohort).drop("user_id"), RAW_PLAY
    )


def ingest_raw_log(
    spark: SparkSession,
    log_path: str,
    plays_path: str,
    quarantine_path: str,
    cutoff: str = CUTOFF,
) -> IngestReport:
    """Write a log's plays with track keys to a table partitioned by ``status``, and quarantine malformed lines."""
    lines = split_lines(read_lines(spark, log_path), RAW_PLAY)
    is_valid = F.col("field_count") == len(RAW_PLAY)
    valid_df, valid_metrics = observe_metrics(
        with_track_key(lines.filter(is_valid).drop("line")).withColumn(
            "status", split_label(cutoff)
        ),
        **{
            status: F.count_if(F.col("status") == status)
            for status in ("history", "live")
        },
    )
    rejected_df, rejected_metrics = observe_metrics(
        lines.filter(~is_valid).select("line_no", "field_count", "line"),
        lines=F.count("*"),
    )
    run_concurrently(
        lambda: ParquetTable(spark, plays_path).replace(
            valid_df, partition_by=["status"]
        ),
        lambda: ParquetTable(spark, quarantine_path).replace(rejected_df),
    )
    return log_report(
        IngestReport(
            valid_metrics.get["history"],
            valid_metrics.get["live"],
            rejected_metrics.get["lines"],
        )
    )


def read_ingested(
    spark: SparkSession, plays_path: str, quarantine_path: str
) -> DataFrame:
    """Read every line of an ingested log, with a ``status`` of ``'history'``, ``'live'`` or ``'rejected'``."""
    valid_df = spark.read.schema(_INGESTED_SCHEMA).parquet(plays_path)
    rejected_df = spark.read.parquet(quarantine_path).withColumn(
        "status", F.lit("rejected")
    )
    return union_all(valid_df, rejected_df).select(
        "line_no", "status", "field_count", *KEYED_PLAY.names
    )
