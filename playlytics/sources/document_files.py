"""Read and write Extended JSON files for import into document stores. Non-ASCII text is not escaped."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from playlytics.functions.times import format_timestamp_millis
from playlytics.operators.frames import union_all, total
from playlytics.operators.quality import checksum
from playlytics.workspace import materialize_with, observe_metrics, scratch_scope

# Target size per file, since a JSON array cannot be split across tasks.
ARRAY_BYTES = 16 << 20


def export_lines(documents: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with JSON Lines files and return the ``document`` column read back from them."""
    documents = _with_extended_json_dates(documents)
    json_df, observation = observe_metrics(
        _serialize_to_json(documents),
        documents=F.count("*"),
        digest=checksum("document"),
    )
    json_df.write.mode("overwrite").text(path)
    return _read_back(documents, path, observation.get, arrays=False)


@scratch_scope()
def export_arrays(
    documents: DataFrame, path: str, array_bytes: int = ARRAY_BYTES
) -> DataFrame:
    """Export like ``export_lines``, but with one JSON array per file. Empty input produces one empty array.

    Documents are written one per line with leading commas, so the files can also be imported line by line.
    """
    documents = _with_extended_json_dates(documents)
    json_df, metrics = materialize_with(
        _serialize_to_json(documents),
        documents=F.count("*"),
        digest=checksum("document"),
        size=total(F.octet_length("document")),
    )
    num_files = max(1, math.ceil(metrics["size"] / array_bytes))
    file_ids = documents.sparkSession.range(num_files).select(
        F.col("id").cast("int").alias("file")
    )
    bucketed_df = union_all(
        json_df.withColumn(
            "file", F.pmod(F.xxhash64("document"), num_files).cast("int")
        ),
        file_ids,
    )
    json_array = F.concat(
        F.lit("[\n"),
        F.array_join(F.sort_array(F.collect_list("document")), "\n,"),
        F.lit("\n]"),
    )
    # Hash partitioning by file ID could leave the first partition empty, and its task would write an empty file.
    arrays = (
        bucketed_df.repartitionById(num_files, "file")
        .groupBy("file")
        .agg(json_array)
        .drop("file")
    )
    arrays.write.mode("overwrite").option("maxRecordsPerFile", 1).text(path)
    return _read_back(documents, path, metrics, arrays=True)


def read_documents(reference_df: DataFrame, path: str, *, arrays: bool) -> DataFrame:
    """Parse JSON files with the schema of ``reference_df`` and return each ``document`` as a JSON string.

    Arrays may use any formatting. A malformed file fails the job.
    """
    return _serialize_to_json(
        reference_df.sparkSession.read.json(
            path, reference_df.schema, multiLine=arrays, mode="FAILFAST"
        )
    )


def _read_back(
    documents: DataFrame, path: str, write_metrics: dict, *, arrays: bool
) -> DataFrame:
    loaded_df = read_documents(documents, path, arrays=arrays)
    if tuple(loaded_df.agg(F.count("*"), checksum("document")).first()) != (
        write_metrics["documents"],
        write_metrics["digest"],
    ):
        raise RuntimeError(
            f"The documents in {path} do not load back as they were written"
        )
    return loaded_df


def _serialize_to_json(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "true"}).alias("document")
    )


def _with_extended_json_dates(documents: DataFrame) -> DataFrame:
    """Convert timestamp columns to ``{"$date": text}``, since JSON has no timestamp type."""
    timestamp_cols = [
        column.name
        for column in documents.schema
        if isinstance(column.dataType, TimestampType)
    ]
    return documents.withColumns(
        {
            name: F.when(
                F.isnotnull(name),
                F.struct(format_timestamp_millis(name).alias("$date")),
            )
            for name in timestamp_cols
        }
    )
