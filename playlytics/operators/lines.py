"""Parse and serialize tab-separated lines. Quotes and backslashes are treated as literal characters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlytics.functions.text import empty_as_null
from playlytics.operators.frames import with_column_once
from playlytics.schemas import KEYED_PLAY

SEPARATOR = "\t"


def split_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add ``field_count`` and the schema's fields, which are all null if the field count does not match."""
    field_count = F.size("_fields")
    fields = [
        F.when(field_count == len(schema), F.get("_fields", index)).alias(name)
        for index, name in enumerate(schema.names)
    ]
    return _with_fields(lines).select(
        *lines.columns, field_count.alias("field_count"), *fields
    )


def parse_strict(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse only the lines whose field count matches the schema. Empty fields remain empty strings."""
    return (
        split_lines(lines, schema)
        .filter(F.col("field_count") == len(schema))
        .drop("line", "field_count")
    )


def parse_lenient(
    lines: DataFrame, schema: StructType, *, keep_full_width: bool = False
) -> DataFrame:
    """Parse all non-blank lines, padding or truncating them to fit the schema. Empty fields become null.

    With ``keep_full_width``, a blank line is also kept if its field count matches the schema.
    """
    fields = [
        empty_as_null(F.get("_fields", index)).alias(name)
        for index, name in enumerate(schema.names)
    ]
    should_keep = ~is_blank_line("line") | (
        F.lit(keep_full_width) & (F.size("_fields") == len(schema))
    )
    return (
        _with_fields(lines)
        .filter(should_keep)
        .select(*lines.drop("line").columns, *fields)
    )


def split_plays(lines: DataFrame) -> DataFrame:
    """Split every line of a keyed play file into fields, with its ``seq``. All fields of a malformed line are null."""
    return split_lines(lines, KEYED_PLAY).select(
        F.col("line_no").alias("seq"), *KEYED_PLAY.names
    )


def parse_plays(lines: DataFrame) -> DataFrame:
    """Parse the well-formed lines of a keyed play file into the history schema, with ``seq`` and empty fields as null."""
    return with_empty_as_null(
        parse_strict(lines, KEYED_PLAY).withColumnRenamed("line_no", "seq")
    )


def with_empty_as_null(plays: DataFrame) -> DataFrame:
    """Replace empty strings with null in every play field."""
    return plays.withColumns({name: empty_as_null(name) for name in KEYED_PLAY.names})


def play_line() -> Column:
    """Serialize the seven fields of a play as one line, writing null as an empty string."""
    return F.concat_ws(
        SEPARATOR, *[F.coalesce(name, F.lit("")) for name in KEYED_PLAY.names]
    )


def is_line_serializable() -> Column:
    """Check that no play field contains a tab or line break, which unquoted TSV cannot represent."""
    text = F.concat_ws("", *KEYED_PLAY.names)
    return ~(text.contains(SEPARATOR) | has_line_break(text))


def has_line_break(text: Column) -> Column:
    """Check whether the text contains a newline or carriage return."""
    return text.contains("\n") | text.contains("\r")


def is_blank_line(line: Column | str) -> Column:
    """Check whether the line is empty or contains only spaces and tabs."""
    return F.ltrim(line, F.lit(" \t")) == ""


def _with_fields(lines: DataFrame) -> DataFrame:
    return with_column_once(lines, "_fields", F.split("line", SEPARATOR))
