"""Read and write play files: headerless, unquoted, tab-separated UTF-8 text.

A path can be a file, a directory or a glob on any Hadoop file system. A path ending in
``.parquet`` refers to a Parquet table with the same content, which is much cheaper to scan.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlytics.operators.frames import broadcast_if_small
from playlytics.operators.lines import (
    is_blank_line,
    parse_lenient,
    parse_plays,
    parse_strict,
    play_line,
    split_plays,
    with_empty_as_null,
)
from playlytics.operators.ranking import row_index_in_partition
from playlytics.schemas import HISTORY, KEYED_PLAY, NUMBERED_LINE, string_schema
from playlytics.workspace import observe_metrics

# Line numbers reserved per byte of a file. Plain text needs one; compressed text needs more.
_NUMBERS_PER_BYTE = 16


@dataclass(frozen=True)
class PatchedFiles:
    """Text files with placeholder lines, prefixed with ``mark``, for rows that cannot be serialized as text.

    ``rows`` holds each placeholder line in ``stand_in``, followed by the fields that replace it on read.
    """

    path: str
    mark: str
    rows: DataFrame

    def __str__(self) -> str:
        return self.path


Files = str | PatchedFiles


def read_lines(spark: SparkSession, path: Files, *, ordered: bool = True) -> DataFrame:
    """Read the ``line`` column and, if ``ordered``, a ``line_no`` that increases in read order.

    Line numbers are not consecutive. They are derived from the file's position in name order, the split's
    byte offset and the row's index in its partition, so they need no extra pass or shuffle.
    """
    if isinstance(path, PatchedFiles):
        return _read_parsed(spark, path, lambda lines: lines, ordered)
    if _is_table(path):
        lines = spark.read.schema(NUMBERED_LINE).parquet(path)
        return lines if ordered else lines.drop("line_no")
    text_df = spark.read.text(path)
    if not ordered:
        return text_df.select(F.col("value").alias("line"))

    file_names = sorted(text_df.inputFiles(), key=_natural_sort_key)
    line_numbers_per_file = 1 << (63 - len(file_names).bit_length())
    first_line_numbers = pa.array(
        range(0, len(file_names) * line_numbers_per_file, line_numbers_per_file),
        pa.int64(),
    )
    file_offsets = spark.createDataFrame(
        pa.table(
            {"file": pa.array(file_names, pa.string()), "first": first_line_numbers}
        )
    )
    offset_in_file = (
        F.col("_metadata.file_block_start") * _NUMBERS_PER_BYTE
        + row_index_in_partition()
    )
    return (
        text_df.select(
            F.input_file_name().alias("file"),
            offset_in_file.alias("within_file"),
            "value",
        )
        .join(broadcast_if_small(file_offsets, len(file_names)), "file", "left")
        .select(
            (F.col("first") + F.col("within_file")).alias("line_no"),
            F.col("value").alias("line"),
        )
    )


def read_strict(
    spark: SparkSession, path: Files, schema: StructType = KEYED_PLAY
) -> DataFrame:
    """Read the lines whose field count matches ``schema``, with their ``line_no``. Empty fields stay empty."""
    return parse_strict(read_lines(spark, path), schema)


def read_lenient(
    spark: SparkSession,
    path: Files,
    schema: StructType = KEYED_PLAY,
    *,
    ordered: bool = True,
) -> DataFrame:
    """Read all non-blank lines, padded or truncated to fit ``schema``. Empty fields become null."""
    return parse_lenient(read_lines(spark, path, ordered=ordered), schema)


def read_history(
    spark: SparkSession, path: Files, *, ordered: bool = True
) -> DataFrame:
    """Read archived plays with lenient parsing. A line of seven empty fields also counts as a play.

    If ``ordered``, the ``seq`` column holds the line order.
    """
    if _is_table(path):
        plays = with_empty_as_null(spark.read.schema(HISTORY).parquet(path))
        return plays if ordered else plays.drop("seq")
    plays = _read_parsed(
        spark,
        path,
        lambda lines: parse_lenient(lines, KEYED_PLAY, keep_full_width=True),
        ordered,
    )
    return plays.withColumnRenamed("line_no", "seq")


def read_history_checked(spark: SparkSession, path: Files) -> DataFrame:
    """Read every line of an archive, setting all fields to null for lines with the wrong field count."""
    return (
        read_history(spark, path)
        if _is_table(path)
        else _read_parsed(spark, path, split_plays, ordered=True)
    )


def read_live_plays(spark: SparkSession, path: str) -> DataFrame:
    """Read the well-formed lines of a live slice into the history schema."""
    return parse_plays(read_lines(spark, path))


def read_untyped(spark: SparkSession, path: Files) -> DataFrame:
    """Read files of unknown schema as ``_c0``, ``_c1``..., taking the column count from the first non-blank line."""
    first_line_field_count = F.min_by(F.size(F.split("line", "\t")), "line_no")
    num_columns = (
        read_lines(spark, path)
        .filter(~is_blank_line("line"))
        .agg(first_line_field_count)
        .first()[0]
        or 0
    )
    schema = string_schema(*[f"_c{index}" for index in range(num_columns)])
    return read_lenient(spark, path, schema, ordered=False)


def write_history(
    plays: DataFrame,
    path: str,
    *,
    order: str | None = None,
    compression: str | None = None,
) -> int:
    """Overwrite ``path`` with one line per play, sorted by the ``order`` column if given. Return the line count."""
    lines = plays.withColumn("line", play_line())
    if order:
        # The serialized line is cheaper to shuffle than seven separate fields.
        lines = lines.select(order, "line").orderBy(order)
    lines, observation = observe_metrics(lines.select("line"), lines=F.count("*"))
    lines.write.mode("overwrite").text(path, compression)
    return observation.get["lines"]


def _read_parsed(
    spark: SparkSession,
    files: Files,
    parse: Callable[[DataFrame], DataFrame],
    ordered: bool,
) -> DataFrame:
    lines = read_lines(spark, str(files), ordered=ordered)
    if not isinstance(files, PatchedFiles):
        return parse(lines)
    is_placeholder = F.col("line").startswith(files.mark)
    restored_df = (
        lines.filter(is_placeholder)
        .withColumnRenamed("line", "stand_in")
        .join(files.rows, "stand_in")
    )
    return parse(lines.filter(~is_placeholder)).union(restored_df.drop("stand_in"))


def _is_table(path: Files) -> bool:
    return str(path).rstrip("/").endswith(".parquet")


def _natural_sort_key(name: str) -> list[str | int]:
    """Return a sort key that compares digit sequences numerically, so ``part-100000`` follows ``part-99999``."""
    tokens = re.split(r"([0-9]+)", name)
    return [int(token) if index % 2 else token for index, token in enumerate(tokens)]
