"""Serving tables that are overwritten in full, backed by a Parquet directory or a MongoDB collection."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from playlytics import filesystem
from playlytics.schemas import WireNames, resolve_wire_names
from playlytics.workspace import scratch_folder

_DOCUMENT_SCHEMES = ("mongodb", "mongodb+srv")


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table in a directory on any Hadoop file system."""

    spark: SparkSession
    path: str

    @property
    def address(self) -> str:
        """The fully qualified path, regardless of how ``path`` was specified."""
        return filesystem.qualify_path(self.spark, self.path)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the entire table with ``df``, which must not read from this table."""
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self.path, partitionBy=list(partition_by)
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df``, whose columns may differ from the existing schema."""
        df.write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """Read all rows with schema merging enabled."""
        return self.spark.read.option("mergeSchema", "true").parquet(self.path)


@dataclass(frozen=True)
class DocumentTable:
    """A MongoDB collection, addressed as ``mongodb://host/database.collection``.

    Requires the MongoDB Spark connector on the classpath. ``keys`` identify a document and form its
    ``_id``, which has a unique index: a single key is renamed to ``_id``, and a composite key is copied
    into it. ``wire_names`` maps DataFrame field names to document field names.
    """

    spark: SparkSession
    address: str = field(repr=False)
    keys: Sequence[str] = ()
    wire_names: Mapping[str, str] = field(default_factory=dict)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire collection with ``df``."""
        self._writer(df).mode("overwrite").save()

    def append(self, df: DataFrame) -> None:
        """Append ``df``, whose columns may differ from the existing schema."""
        self._writer(df).mode("append").save()

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one document per row. Replaying the same ``batch_id`` is idempotent."""
        options = {
            "operationType": "replace",
            "upsertDocument": "true",
            "idFieldList": "_id",
            "ordered": "false",
        }
        self._writer(df).options(**options).mode("append").save()

    def has_batches(self) -> bool:
        """Return False: a collection does not track batch IDs, so any stream may write to it."""
        return False

    def read(self) -> DataFrame:
        """Read all documents."""
        documents = (
            self.spark.read.format("mongodb")
            .option("connection.uri", self.address)
            .load()
        )
        if len(self.keys) > 1:
            documents = documents.drop("_id")
        return _rename_fields(
            documents,
            _invert_mapping(_top_level_wire_names(self.keys, self.wire_names)),
            _invert_mapping(self.wire_names),
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        documents = as_documents(df, self.keys, self.wire_names)
        return documents.write.format("mongodb").option("connection.uri", self.address)


Table = ParquetTable | DocumentTable


def as_documents(
    df: DataFrame, keys: Sequence[str], wire_names: Mapping[str, str]
) -> DataFrame:
    """Apply ``wire_names`` recursively. A single key is renamed to ``_id``, and a composite key is copied into it."""
    renamed_df = _rename_fields(df, _top_level_wire_names(keys, wire_names), wire_names)
    return (
        renamed_df.withColumn(
            "_id", F.struct(*resolve_wire_names(keys, wire_names).values())
        )
        if len(keys) > 1
        else renamed_df
    )


def is_document_store(address: str) -> bool:
    """Return whether ``address`` refers to a MongoDB database or collection."""
    return urlsplit(address).scheme in _DOCUMENT_SCHEMES


def open_table(
    spark: SparkSession,
    address: str,
    wire_names: WireNames = None,
    keys: Sequence[str] = (),
) -> Table:
    """Open the table at a directory path or a MongoDB URI."""
    if is_document_store(address):
        return DocumentTable(spark, address, keys, wire_names or {})
    return ParquetTable(spark, address)


def open_catalog(
    spark: SparkSession, address: str, wire_names: WireNames = None
) -> Table:
    """Open the catalog table, which has one document per track."""
    return open_table(spark, address, wire_names, ["track_key"])


def open_playlists(
    spark: SparkSession, address: str, wire_names: WireNames = None
) -> Table:
    """Open the playlists table, which has one document per playlist."""
    return open_table(spark, address, wire_names, ["playlist_id"])


def open_recommendations(
    spark: SparkSession, address: str, wire_names: WireNames = None
) -> Table:
    """Open the recommendations table, which has one document per listener."""
    return open_table(spark, address, wire_names, ["user_id"])


def scratch_table(spark: SparkSession) -> ParquetTable:
    """Return a new temporary table with the lifetime of a scratch directory."""
    return ParquetTable(spark, f"{scratch_folder(spark)}/table")


def table_address(base_address: str, name: str) -> str:
    """Build the address of table ``name`` in a directory or a MongoDB database."""
    if is_document_store(base_address):
        parts = urlsplit(base_address)
        return parts._replace(path=f"{parts.path}.{name}").geturl()
    return f"{base_address.rstrip('/')}/{name}"


def _top_level_wire_names(
    keys: Sequence[str], wire_names: Mapping[str, str]
) -> Mapping[str, str]:
    return {**wire_names, keys[0]: "_id"} if len(keys) == 1 else wire_names


def _rename_fields(
    df: DataFrame, column_mapping: Mapping[str, str], nested_mapping: Mapping[str, str]
) -> DataFrame:
    def rename_nested(data_type: DataType) -> DataType:
        if isinstance(data_type, ArrayType):
            return ArrayType(rename_nested(data_type.elementType))
        if isinstance(data_type, StructType):
            return StructType(
                [
                    StructField(
                        nested_mapping.get(f.name, f.name), rename_nested(f.dataType)
                    )
                    for f in data_type
                ]
            )
        return data_type

    cast_cols = [
        F.col(column.name).cast(rename_nested(column.dataType)).alias(column.name)
        for column in df.schema
    ]
    return df.select(cast_cols).withColumnsRenamed(dict(column_mapping))


def _invert_mapping(mapping: Mapping[str, str]) -> dict[str, str]:
    return {wire_name: name for name, wire_name in mapping.items()}
