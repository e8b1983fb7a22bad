"""Flag rows that belong to accounts scheduled for erasure.

Each function returns every input row unchanged in the struct ``row``, with a non-null ``erased``
flag. Ids are matched exactly and null never matches. A row that is too malformed to identify its
user is flagged if it contains one of the ids anywhere.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.operators.lines import SEPARATOR
from playlytics.operators.messages import decode_messages
from playlytics.schemas import WireNames


def mark_rows(rows: DataFrame, user_ids: Sequence[str]) -> DataFrame:
    """Flag rows whose ``user_id`` is in ``user_ids``."""
    return _flag_erased(rows, F.struct("*"), F.col("user_id").isin(*user_ids))


def mark_lines(lines: DataFrame, user_ids: Sequence[str]) -> DataFrame:
    """Flag lines of any field count whose first field is in ``user_ids``, and lines with no tab that contain an id."""
    line = F.col("line")
    user_id_matches = F.substring_index(line, SEPARATOR, 1).isin(*user_ids)
    erased = F.when(line.contains(SEPARATOR), user_id_matches).otherwise(
        _contains_any_user_id(line, user_ids)
    )
    return _flag_erased(lines, F.struct("*"), erased)


def mark_messages(
    records: DataFrame, user_ids: Sequence[str], wire_names: WireNames = None
) -> DataFrame:
    """Flag topic records whose key or ``user_id`` is in ``user_ids``, and unparseable records that contain an id."""
    decoded = decode_messages(
        records.select(F.struct("*").alias("row"), "msg_key", "msg_value"), wire_names
    )
    key_matches = F.col("msg_key").cast("string").isin(*user_ids)
    user_id_matches = F.col("user_id").isin(*user_ids)
    value_matches = F.when(F.col("readable"), user_id_matches).otherwise(
        _contains_any_user_id(F.col("msg_value"), user_ids)
    )
    return _flag_erased(decoded, F.col("row"), key_matches | value_matches)


def _contains_any_user_id(value: Column, user_ids: Sequence[str]) -> Column:
    """Check whether ``value`` contains any of the ids. Compares bytes because it may not be valid UTF-8."""
    binary_ids = F.lit(list(user_ids)).cast("array<binary>")
    return F.exists(
        binary_ids, lambda user_id: F.contains(value.cast("binary"), user_id)
    )


def _flag_erased(rows: DataFrame, row: Column, erased: Column) -> DataFrame:
    return rows.select(
        row.alias("row"), F.coalesce(erased, F.lit(False)).alias("erased")
    )
