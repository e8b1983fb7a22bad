"""Times travel as UTC text like ``2009-04-30T23:59:59Z``.

Nothing here depends on the session's time zone, and text in any other form becomes null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_DATETIME_LENGTH = len("yyyy-mm-ddThh:mm:ss")


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 UTC string into a timestamp."""
    return _if_well_formed(
        text, F.substring(text, 1, _DATETIME_LENGTH + 1).try_cast("timestamp")
    )


def to_epoch_second(text: Column | str) -> Column:
    """Convert a timestamp string to Unix epoch seconds."""
    return F.unix_seconds(parse_timestamp(text))


def to_utc_datetime(text: Column | str) -> Column:
    """Parse a timestamp string into a UTC ``timestamp_ntz`` for extracting calendar fields."""
    return _if_well_formed(
        text, F.substring(text, 1, _DATETIME_LENGTH).try_cast("timestamp_ntz")
    )


def to_utc_date(text: Column | str) -> Column:
    """Return the UTC date of a timestamp string."""
    return to_utc_datetime(text).cast("date")


def extract_hour(text: Column | str) -> Column:
    """Extract the hour by position, without validating the rest of the string."""
    return F.substring(text, 12, 2).try_cast("int")


def format_epoch_second(epoch_seconds: Column) -> Column:
    """Format Unix epoch seconds as an ISO 8601 UTC string."""
    utc_datetime = F.expr(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    ) + epoch_seconds * F.expr("INTERVAL 1 SECOND")
    return F.concat(
        F.replace(utc_datetime.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as an ISO 8601 UTC string, truncated to seconds."""
    return format_epoch_second(F.unix_seconds(timestamp))


def format_timestamp_millis(timestamp: Column | str) -> Column:
    """A timestamp as text like ``2009-04-30T23:59:59.250Z``, cut to whole milliseconds."""
    millis_suffix = F.format_string(".%03dZ", F.pmod(F.unix_millis(timestamp), 1000))
    return F.replace(format_timestamp(timestamp), F.lit("Z"), millis_suffix)


def row_processing_time() -> Column:
    """Return each row's processing time, unlike ``current_timestamp``, which is constant within a query."""
    return F.timestamp_millis(
        F.java_method(F.lit("java.lang.System"), F.lit("currentTimeMillis")).cast(
            "bigint"
        )
    )


def _if_well_formed(text: Column | str, value: Column) -> Column:
    return F.when(F.rlike(text, F.lit(_TIME_PATTERN)), value)
