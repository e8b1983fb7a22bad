"""Row-level filters and derived columns for plays, shared by several analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.functions.text import (
    normalize_chart_artist,
    has_text,
    is_non_empty,
    track_key,
)
from playlytics.functions.times import to_epoch_second, to_utc_datetime
from playlytics.operators.frames import with_column_once
from playlytics.schemas import CUTOFF

# Deduplication key: rows that match on these columns are the same play.
PLAY_KEY_COLUMNS = ("user_id", "played_at", "track_key")


def with_track_key(plays: DataFrame) -> DataFrame:
    """Add ``track_key``, derived from the artist name and track title."""
    return plays.withColumn("track_key", track_key())


def split_label(cutoff: str = CUTOFF) -> Column:
    """Label plays at or after ``cutoff`` as ``'live'`` and the rest, including null timestamps, as ``'history'``."""
    return F.when(F.col("played_at") >= cutoff, "live").otherwise("history")


def split_at_cutoff(
    plays: DataFrame, cutoff: str = CUTOFF
) -> tuple[DataFrame, DataFrame]:
    """Split plays into history and live DataFrames. Every play is in exactly one of them."""
    label = split_label(cutoff)
    return plays.filter(label == "history"), plays.filter(label == "live")


def sort_chronologically(plays: DataFrame, sequence_col: str = "seq") -> DataFrame:
    """Sort plays by ``played_at``, breaking ties by ``sequence_col``."""
    return plays.orderBy("played_at", sequence_col)


def deduplicate_plays(plays: DataFrame, sequence_col: str) -> DataFrame:
    """Keep each play's row with the lowest ``sequence_col``. Duplicates are partially aggregated before the shuffle."""
    first_record = F.min_by(
        F.struct(*plays.drop(*PLAY_KEY_COLUMNS).columns), sequence_col
    )
    return (
        plays.groupBy(*PLAY_KEY_COLUMNS)
        .agg(first_record.alias("first"))
        .select(*PLAY_KEY_COLUMNS, "first.*")
    )


def has_display_names() -> Column:
    """Return whether the artist name, track name and track key are all non-blank."""
    return has_text("artist_name") & has_text("track_name") & has_text("track_key")


def filter_named_plays(plays: DataFrame) -> DataFrame:
    """Keep plays with non-blank display names and track key."""
    return plays.filter(has_display_names())


def filter_by_artist(plays: DataFrame, artist: str) -> DataFrame:
    """Keep plays of ``artist``. Matching is case-insensitive but whitespace-sensitive."""
    return plays.filter(F.lower("artist_name") == F.lower(F.lit(artist)))


def with_artist(plays: DataFrame) -> DataFrame:
    """Keep plays with a user and an artist, and add the name normalized for charts as ``artist``."""
    has_user_and_artist = F.isnotnull("user_id") & is_non_empty(F.trim("artist_name"))
    return plays.filter(has_user_and_artist).withColumn(
        "artist", normalize_chart_artist()
    )


def with_utc_datetime(plays: DataFrame) -> DataFrame:
    """Keep plays with a valid timestamp and add its UTC datetime as ``clock``."""
    return with_column_once(plays, "clock", to_utc_datetime("played_at")).filter(
        F.isnotnull("clock")
    )


def with_epoch_seconds(plays: DataFrame) -> DataFrame:
    """Keep plays with a valid timestamp and add its Unix epoch seconds as ``second``."""
    return with_column_once(plays, "second", to_epoch_second("played_at")).filter(
        F.isnotnull("second")
    )
