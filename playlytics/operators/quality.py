"""Data quality checks for validity, completeness and integrity."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.functions.text import has_text, track_key
from playlytics.functions.times import to_utc_datetime
from playlytics.operators.frames import union_all, total
from playlytics.operators.plays import PLAY_KEY_COLUMNS
from playlytics.schemas import CUTOFF


def build_quality_report(plays: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Validate a play archive and return one row per check, with failed and total row counts."""
    has_valid_time = F.isnotnull(to_utc_datetime("played_at"))
    failure_conditions = {
        "blank_user": ~has_text("user_id"),
        "blank_artist": ~has_text("artist_name"),
        "blank_title": ~has_text("track_name"),
        "blank_track_id": ~has_text("track_id"),
        "blank_key": ~has_text("track_key"),
        "bad_time": ~has_valid_time,
        "after_cutoff": (F.col("played_at") >= cutoff) & has_valid_time,
        "wrong_key": (F.col("track_key") != track_key()) & has_text("track_key"),
    }
    distinct_count = (
        plays.select(*PLAY_KEY_COLUMNS).distinct().agg(F.count("*")).scalar()
    )
    counts = plays.agg(
        F.count("*").alias("total"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ]
    )
    return (
        counts.withColumn("repeated", F.col("total") - distinct_count)
        .unpivot("total", [*failure_conditions, "repeated"], "check_name", "failed")
        .select("check_name", "failed", "total")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column, with the table's ``row_count`` and the column's non-null count as ``filled``."""
    non_null_counts = F.array(*[F.count(name) for name in df.columns]).cast(
        "array<bigint>"
    )
    counts_by_column = F.map_from_arrays(
        F.lit(df.columns).cast("array<string>"), non_null_counts
    )
    counts = df.agg(
        F.count("*").alias("row_count"), counts_by_column.alias("by_column")
    )
    return counts.select(
        "row_count", F.explode("by_column").alias("column_name", "filled")
    ).select("column_name", "row_count", "filled")


def fingerprint(text: Column | str) -> Column:
    """Compute an order-independent aggregate digest by summing the first 60 bits of each value's SHA-256."""
    digest = F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("bigint")
    return total(digest.cast("decimal(38,0)"))


def checksum(value: Column | str, where: Column | None = None) -> Column:
    """Compute an aggregate checksum of values of any type for read-back verification. Cheaper than ``fingerprint``."""
    digest = F.xxhash64(value).cast("decimal(38,0)")
    return total(digest if where is None else F.when(where, digest))


def table_fingerprint(df: DataFrame) -> DataFrame:
    """Return a table's row count and fingerprint, used to verify that a regenerated copy is identical."""
    row_json = F.to_json(
        F.struct("*"),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
    )
    return df.agg(
        F.count("*").alias("row_count"), fingerprint(row_json).alias("fingerprint")
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named table."""
    return union_all(
        *[
            df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
            for name, df in tables.items()
        ]
    )
