"""Column and staging helpers shared by the corpus operators."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.llm.kernels.texts import SLICE_BYTES, apply_in_slices
from playlytics.operators.frames import broadcast_if_small
from playlytics.session import setting
from playlytics.workspace import materialize_with

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at 4 MB, unless the session already sets a limit.

    With Spark's 64 MB default, a batch and its results use hundreds of megabytes of off-heap memory
    per task. The limit is read at execution time, so it is left set on the session.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def readable(text: Column | str = "text") -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with the replacement character."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def doc_id_sort_key() -> Column:
    """Return ``doc_id`` as a numeric sort key that orders nulls last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1))


def content_hash(text: Column) -> Column:
    """Return the 128-bit MD5 digest of the text."""
    return F.unhex(F.md5(text))


def apply_text_kernel(
    kernel: Callable[..., pa.Array],
    return_type: str,
    *texts: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a kernel to size-limited slices of text columns as an Arrow UDF.

    The UDF is marked non-deterministic only to stop the optimizer from duplicating it in downstream filters.
    """
    udf = F.arrow_udf(
        apply_in_slices(kernel, slice_bytes), return_type
    ).asNondeterministic()
    return udf(*map(readable, texts))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if the body uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def unused_column_name(rows: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it does not collide with a column of ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def stage_with_aggregates(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run ``materialize_with``, cleaning up the job's shuffle files immediately rather than at garbage collection."""
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return materialize_with(rows, **aggregates)


def stage_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` to shared storage and return the result with its row count."""
    staged, metrics = stage_with_aggregates(rows, rows=F.count("*"))
    return staged, metrics["rows"]


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage."""
    return stage_with_count(rows)[0]


def stage_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table, broadcasting it if small to avoid shuffling the larger side of a join."""
    return broadcast_if_small(*stage_with_count(rows))
