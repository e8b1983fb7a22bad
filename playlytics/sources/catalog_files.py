"""Read and write the catalog as JSON documents, one per line, with the track key as ``_id``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from playlytics.functions.text import has_text
from playlytics.operators.catalog import first_spelling
from playlytics.operators.frames import with_column_once
from playlytics.operators.json_objects import with_parsed_object
from playlytics.schemas import WireNames, resolve_wire_names, string_schema

_NAMES = ("artist_name", "track_name")


def export_catalog(catalog: DataFrame, path: str, wire_names: WireNames = None) -> None:
    """Overwrite ``path`` with JSON Lines files that are globally sorted by key when read in filename order."""
    name_cols = [
        F.col(name).alias(wire_name)
        for name, wire_name in resolve_wire_names(_NAMES, wire_names).items()
    ]
    catalog.orderBy("track_key").select(
        F.col("track_key").alias("_id"), *name_cols
    ).write.mode("overwrite").json(path)


def parse_documents(lines_df: DataFrame, wire_names: WireNames = None) -> DataFrame:
    """Parse an export and deduplicate by ``_id``, keeping the first document's names and a ``documents`` count.

    Accepts JSON Lines, or JSON arrays with one document per line and leading commas.
    Malformed documents and those without a valid ID are counted under a null key.
    """
    line = F.col("line")
    text = F.when(line.startswith(","), F.substr(line, F.lit(2))).otherwise(line)
    parsed_df = with_parsed_object(
        lines_df.filter(~line.isin("", "[", "]")), "document", text, _schema(wire_names)
    )
    return _deduplicate_documents(parsed_df, wire_names)


def read_document_arrays(
    spark: SparkSession, path: str, wire_names: WireNames = None
) -> DataFrame:
    """Read files that each contain one JSON array in any layout, deduplicating as in ``parse_documents``.

    These files are not splittable, so each is read by a single task. A malformed file fails the job.
    """
    df = spark.read.json(path, _schema(wire_names), multiLine=True, mode="FAILFAST")
    sort_key = F.struct(
        "_metadata.file_path", F.monotonically_increasing_id().alias("row")
    )
    return _deduplicate_documents(
        df.select(sort_key.alias("line_no"), F.struct(*df.columns).alias("document")),
        wire_names,
    )


def get_valid_entries(documents_df: DataFrame) -> DataFrame:
    """Return the catalog entries with a non-null key from the output of ``parse_documents``."""
    return documents_df.filter(F.isnotnull("track_key")).drop("documents")


def _schema(wire_names: WireNames) -> StructType:
    """Build the document schema. ``_id`` is a variant to preserve its JSON type, distinguishing 7 from "7"."""
    return string_schema(*resolve_wire_names(_NAMES, wire_names).values()).add(
        "_id", VariantType()
    )


def _deduplicate_documents(parsed_df: DataFrame, wire_names: WireNames) -> DataFrame:
    field_mapping = resolve_wire_names(_NAMES, wire_names)
    document_id = F.col("document._id")
    key = F.when(
        F.schema_of_variant(document_id) == "STRING", document_id.cast("string")
    )
    documents_df = with_column_once(parsed_df, "key", key).select(
        "line_no",
        F.when(has_text("key"), F.col("key")).alias("track_key"),
        *[
            F.col("document")[wire_name].alias(name)
            for name, wire_name in field_mapping.items()
        ],
    )
    return first_spelling(documents_df, "line_no", documents=F.count("*"))
