"""Queries over raw logs, play files and the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.operators import cohort, plays, quality
from playlytics.operators.charts import plays_per_user
from playlytics.operators.ranking import with_row_number
from playlytics.plans import archive, preparation, statistics
from playlytics.queries import sql_terms as terms
from playlytics.schemas import KEYED_PLAY, RAW_PLAY
from playlytics.session import run_concurrently
from playlytics.sources import play_files
from playlytics.sources.snapshot import Snapshot
from playlytics.sources.tables import scratch_table
from playlytics.workspace import materialize, scratch_folder, scratch_scope


def prepare_cohort_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cohort's history and live slice, and return each output row with its source line number."""
    snapshot = Snapshot(spark, data_dir)
    folder = scratch_folder(spark)
    members = scratch_table(spark)
    with scratch_scope():
        log_files = snapshot.line_files("raw_log")
        output_paths = (f"{folder}/history", f"{folder}/live")
        report = preparation.prepare_cohort_archives(
            spark, log_files, *output_paths, members=members
        )

    # Text files do not store source line numbers, so recover them by joining on output position.
    written_df, lineage_df = run_concurrently(
        lambda: with_row_number(
            play_files.read_strict(spark, f"{folder}/*"), ["line_no"], "place"
        ),
        lambda: _cohort_lineage(snapshot.table("raw_log"), members.read()),
    )
    is_live = F.col("place") > report.history_lines
    return lineage_df.join(written_df.drop("line_no"), "place").select(
        "line_no",
        F.when(is_live, "live").otherwise("history").alias("side"),
        (F.col("place") - F.when(is_live, report.history_lines).otherwise(0)).alias(
            "ordinal"
        ),
        *KEYED_PLAY.names,
    )


def _cohort_lineage(log_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Map each cohort play's ``line_no`` to its output position (``place``): history first, then live plays by time."""
    live_time = F.when(plays.split_label() == "live", F.col("played_at")).alias(
        "live_time"
    )
    lineage_df = materialize(
        preparation.extract_cohort_plays(log_df, members_df).select(
            "line_no", live_time
        )
    )
    return with_row_number(lineage_df, ["live_time", "line_no"], "place").drop(
        "live_time"
    )


PREPARE_COHORT_ARCHIVES_SQL = f"""
SELECT line_no, side,
       row_number() OVER (PARTITION BY side ORDER BY if(side = 'live', played_at, ''), line_no) AS ordinal,
       user_id, played_at, artist_id, artist_name, track_id, track_name, {terms.TRACK_KEY} AS track_key
FROM (SELECT *, if(played_at < '2009-05-01', 'history', 'live') AS side FROM {terms.RAW_PLAYS})
WHERE user_id IN (SELECT user_id FROM {terms.COHORT})
"""


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, eligible and sampled users in the raw log, and the cohort's history and live plays."""
    return cohort.cohort_summary(Snapshot(spark, data_dir).table("raw_log"))


COHORT_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM {terms.RAW_USERS}) AS users_seen,
       (SELECT count(*) FROM {terms.RAW_USERS} WHERE plays >= 1000) AS users_eligible,
       (SELECT count(*) FROM {terms.COHORT}) AS users_drawn,
       count(*) FILTER (played_at < '2009-05-01') AS history_lines,
       count(*) FILTER (played_at >= '2009-05-01') AS slice_lines
FROM {terms.RAW_PLAYS} WHERE user_id IN (SELECT user_id FROM {terms.COHORT})
"""


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with enough plays in the raw log to be eligible for cohort sampling."""
    return cohort.active_users(
        plays_per_user(cohort.user_lines(Snapshot(spark, data_dir).table("raw_log")))
    )


ACTIVE_USERS_SQL = f"SELECT * FROM {terms.RAW_USERS} WHERE plays >= 1000"


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a cohort of active users and return them with their log line counts."""
    return cohort.sample_users(active_users(spark, data_dir))


SAMPLE_USERS_SQL = f"SELECT * FROM {terms.COHORT}"


def ingest_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add track keys, split the raw log, quarantine malformed lines, and return every line with its status."""
    folder = scratch_folder(spark)
    output_paths = f"{folder}/plays", f"{folder}/quarantine"
    preparation.ingest_raw_log(
        spark, Snapshot(spark, data_dir).path("raw_log"), *output_paths
    )
    return preparation.read_ingested(spark, *output_paths)


INGEST_RAW_LOG_SQL = f"""
SELECT line_no,
       CASE WHEN played_at IS NULL THEN 'rejected' WHEN played_at < '2009-05-01' THEN 'history' ELSE 'live' END
           AS status,
       len(string_split(line, chr(9)))::INT AS field_count,
       user_id, played_at, artist_id, artist_name, track_id, track_name, track_key
FROM raw_log LEFT JOIN (SELECT *, {terms.TRACK_KEY} AS track_key FROM {terms.RAW_PLAYS}) USING (line_no)
"""


def read_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw log lines with exactly six fields from text files, leaving values unchanged."""
    files = Snapshot(spark, data_dir).line_files("raw_log", ordered=False)
    return play_files.read_strict(spark, files, RAW_PLAY).drop("line_no")


READ_STRICT_SQL = f"SELECT * EXCLUDE (line_no) FROM {terms.RAW_PLAYS}"


def read_archive_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live slice's text files permissively, keeping lines with missing or extra fields."""
    files = Snapshot(spark, data_dir).line_files("live_lines", ordered=False)
    return play_files.read_lenient(spark, files, ordered=False)


READ_ARCHIVE_LENIENT_SQL = f"""
SELECT {terms.PLAY_PROJECTION} FROM {terms.LIVE_FIELDS} WHERE trim(line, ' ' || chr(9)) <> ''
"""


def read_archive_untyped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke-test the live slice's files without a schema, counting rows and non-empty values per column."""
    return archive.inspect_archive(
        spark, Snapshot(spark, data_dir).line_files("live_lines")
    )


READ_ARCHIVE_UNTYPED_SQL = f"""
WITH kept AS (SELECT * FROM {terms.LIVE_FIELDS} WHERE trim(line, ' ' || chr(9)) <> '')
SELECT '_c' || i AS column_name, count(*) AS row_count, count(nullif(f[i + 1], '')) AS filled
FROM (SELECT f, unnest(range((SELECT arg_min(len(f), line_no) FROM kept))) AS i FROM kept) GROUP BY i
"""


def chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort live plays, including late-arriving records, by event time."""
    return plays.sort_chronologically(Snapshot(spark, data_dir).live_plays())


CHRONOLOGICAL_SQL = (
    f"SELECT * FROM {terms.LIVE_PLAYS} ORDER BY played_at NULLS FIRST, seq"
)


def archive_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history to a text archive and return its line count, skipped row count and fingerprint."""
    path = f"{scratch_folder(spark)}/archive"
    report = archive.archive_history(Snapshot(spark, data_dir).history(), path)
    skipped_count = F.lit(report.left_out).cast("bigint").alias("left_out")
    return archive.verify_archive(spark, path).select(
        "line_count", skipped_count, "fingerprint"
    )


ARCHIVE_HISTORY_SQL = r"""
SELECT count(*) FILTER (fits) AS line_count, count(*) FILTER (NOT fits) AS left_out,
       coalesce(sum(('0x' || sha256(line)[:15])::BIGINT) FILTER (fits), 0)::DECIMAL(38, 0) AS fingerprint
FROM (SELECT array_to_string([coalesce(field, '') FOR field IN fields], chr(9)) AS line,
             len(string_split(line, chr(9))) = 7 AND NOT regexp_matches(line, '[\r\n]') AS fits
      FROM (SELECT [user_id, played_at, artist_id, artist_name, track_id, track_name, track_key] AS fields
            FROM play_history))
"""


def table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the history table's row count and digest for comparison with a regenerated copy."""
    return quality.table_fingerprint(Snapshot(spark, data_dir).history())


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history rows that fail each data quality check."""
    return quality.build_quality_report(Snapshot(spark, data_dir).history())


HISTORY_QUALITY_REPORT_SQL = f"""
SELECT check_name, failed, total
FROM (SELECT count(*) AS total,
             count(*) FILTER (NOT {terms.has_text('user_id')}) AS blank_user,
             count(*) FILTER (NOT {terms.has_text('artist_name')}) AS blank_artist,
             count(*) FILTER (NOT {terms.has_text('track_name')}) AS blank_title,
             count(*) FILTER (NOT {terms.has_text('track_id')}) AS blank_track_id,
             count(*) FILTER (NOT {terms.has_text('track_key')}) AS blank_key,
             count(*) FILTER (t IS NULL) AS bad_time,
             count(*) FILTER (t >= DATE '2009-05-01') AS after_cutoff,
             count(*) FILTER ({terms.has_text('track_key')} AND track_key <> {terms.TRACK_KEY}) AS wrong_key,
             count(*) FILTER (copy_no > 1) AS repeated
      FROM (SELECT *, {terms.valid_time('played_at')} AS t,
                   row_number() OVER (PARTITION BY user_id, played_at, track_key ORDER BY seq) AS copy_no
            FROM play_history))
UNPIVOT (failed FOR check_name IN (COLUMNS(* EXCLUDE (total))))
"""


def merge_live_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the live slice into the history and return the deduplicated archive."""
    snapshot = Snapshot(spark, data_dir)
    target = archive.open_merged_archive(spark, scratch_folder(spark))
    archive.merge_live_into_history(snapshot.history(), snapshot.live_plays(), target)
    return target.read()


MERGE_LIVE_INTO_HISTORY_SQL = f"""
SELECT source, seq AS source_no, * EXCLUDE (source, seq) FROM {terms.ALL_PLAYS}
QUALIFY row_number() OVER (PARTITION BY user_id, played_at, track_key ORDER BY source, seq) = 1
"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in the documents' text files, and read the counts back."""
    table = scratch_table(spark)
    with scratch_scope():
        statistics.word_count(spark, Snapshot(spark, data_dir).document_files(), table)
    return table.read()


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\x0b\f\r]+')) AS word FROM documents) GROUP BY word
"""
