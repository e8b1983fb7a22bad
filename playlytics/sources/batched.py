"""Parquet tables that are updated incrementally in batches.

Each batch is written to its own directory and is visible only once Spark adds the ``_SUCCESS`` marker.
Writes are therefore atomic and idempotent: partial writes are ignored and committed batches are skipped
on retry. A table supports a single writer, as batch IDs from two streams, or from a stream and a batch
job, would collide.

Consecutive batches are compacted into one directory as they accumulate, as are consecutive compacted
directories. Readers ignore directories superseded by compaction. This module never deletes them;
``superseded`` lists them for a retention policy.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlytics import filesystem
from playlytics.operators.skew import salted_join
from playlytics.schemas import WireNames
from playlytics.session import is_small
from playlytics.sources.tables import DocumentTable, is_document_store

BATCHES_PER_MERGE = 60

_SEED = -1
_BUCKETS = 1 << 16
_ROW_GROUP_BYTES = 16 << 20
_FOLDER_NAME = re.compile(r"batches_(-?\d+)_to_(-?\d+)")


class _BatchRange(NamedTuple):
    """The inclusive range of batch IDs stored in one directory."""

    first: int
    last: int

    @property
    def batches(self) -> int:
        return self.last - self.first + 1


class AppendTable:
    """An append-only table.

    ``lookup_by`` specifies the lookup key columns. The seed and compacted directories are clustered
    by a hash bucket of these columns, so a lookup reads only the row groups containing its buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        lookup_by: Sequence[str] = (),
    ) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self._lookup_by = list(lookup_by)
        self._stored_schema = f"{schema}, _deleted boolean, _batch bigint, _bucket int"

    def is_seeded(self) -> bool:
        """Return whether any batch, including the seed, has been committed."""
        return bool(self._spans())

    def has_batches(self) -> bool:
        """Return whether any batch has been committed after the seed."""
        return any(span.last > _SEED for span in self._spans())

    def seed(self, rows: DataFrame) -> None:
        """Write the initial data unless the table is already seeded."""
        if not self.is_seeded():
            self.append(rows, _SEED)

    def stream_seed(self) -> DataFrame:
        """Return a stream that emits the seed data in its first micro-batch, to bootstrap Spark's state store."""
        return self.spark.readStream.schema(self.schema).parquet(
            self._folder(_BatchRange(_SEED, _SEED))
        )

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows under ``batch_id``, which defaults to the next batch ID."""
        self._write_batch(rows, batch_id, F.lit(False))

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        spans = self._spans()
        return self._current(self._stored(spans), spans)

    def lookup(self, keys_df: DataFrame, within: Column | None = None) -> DataFrame:
        """Return the current rows matching ``keys_df`` on the ``lookup_by`` columns, using null-safe equality.

        ``within`` is a range predicate, usually on time, that enables file skipping. It is applied to
        every stored version of a row, so once it is true for a key it must stay true for later versions.
        """
        if not self._lookup_by:
            raise ValueError(
                f"The table at {self.path} was opened without lookup columns"
            )
        spans = self._spans()
        stored_df = self._stored(spans)
        if spans and not is_small(stored_df):
            stored_df = stored_df.filter(self._shares_bucket_with(keys_df))
        if within is not None:
            stored_df = stored_df.filter(within | F.col("_deleted"))
        # Wrap the join key in a struct to make the join null-safe.
        join_key = F.struct(*self._lookup_by).alias("_key")
        matched_df = salted_join(
            stored_df.select("*", join_key),
            keys_df.select(join_key).distinct(),
            "_key",
            "left_semi",
        )
        return self._current(matched_df.drop("_key"), spans)

    def compact(self) -> None:
        """Compact the whole table into one directory."""
        self._merge(self._spans())

    def superseded(self) -> list[str]:
        """List directories superseded by compaction. They can be deleted once reads that predate it have finished."""
        active_spans = self._spans()
        return [
            self._folder(span)
            for span in self._all_spans()
            if any(
                span != active
                and active.first <= span.first
                and span.last <= active.last
                for active in active_spans
            )
        ]

    def _write_batch(
        self, rows: DataFrame, batch_id: int | None, is_deleted: Column
    ) -> None:
        spans = self._spans()
        write_id = (
            max((span.last for span in spans), default=_SEED) + 1
            if batch_id is None
            else batch_id
        )
        if any(span.first <= write_id <= span.last for span in spans):
            return
        data_cols = [F.col(field.name).cast(field.dataType) for field in self.schema]
        meta_cols = is_deleted.alias("_deleted"), F.lit(write_id).cast("bigint").alias(
            "_batch"
        )
        self._write(
            rows.select(*data_cols, *meta_cols).withColumn("_bucket", self._bucket()),
            _BatchRange(write_id, write_id),
        )

        # To limit write amplification, compact a directory only with at least as many newer batches as it contains.
        recent = [
            span
            for span in [*spans, _BatchRange(write_id, write_id)]
            if span.first != _SEED
        ][-BATCHES_PER_MERGE:]
        if len(recent) == BATCHES_PER_MERGE and recent[0].batches <= sum(
            span.batches for span in recent[1:]
        ):
            self._merge(recent)

    def _merge(self, spans: Sequence[_BatchRange]) -> None:
        if len(spans) > 1:
            self._write(
                self._settle(self._stored(spans)),
                _BatchRange(spans[0].first, spans[-1].last),
            )

    def _write(self, df: DataFrame, span: _BatchRange) -> None:
        if self._lookup_by and (span.first == _SEED or span.batches > 1):
            df = df.hint("rebalance", "_bucket").sortWithinPartitions("_bucket")
        options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
            "parquet.block.size": _ROW_GROUP_BYTES,
        }
        df.write.mode("overwrite").options(**options).parquet(self._folder(span))

    def _bucket(self) -> Column:
        return (
            F.pmod(F.xxhash64(*self._lookup_by), _BUCKETS)
            if self._lookup_by
            else F.lit(None)
        ).cast("int")

    def _shares_bucket_with(self, keys_df: DataFrame) -> Column:
        """Build a bucket filter for Parquet pushdown, or a no-op if there are no buckets or too many to prune well."""
        buckets = [
            str(bucket)
            for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
        ]
        return (
            F.expr(f"_bucket IN ({', '.join(buckets)})")
            if 0 < len(buckets) <= _BUCKETS // 8
            else F.lit(True)
        )

    def _spans(self) -> list[_BatchRange]:
        """Return the committed batch ranges in order, excluding those superseded by compaction."""
        spans: list[_BatchRange] = []
        for span in self._all_spans():
            is_superseded = spans and span.last <= spans[-1].last
            if not is_superseded and filesystem.exists(
                self.spark, f"{self._folder(span)}/_SUCCESS"
            ):
                spans.append(span)
        return spans

    def _all_spans(self) -> list[_BatchRange]:
        matches = map(
            _FOLDER_NAME.fullmatch, filesystem.list_folder(self.spark, self.path)
        )
        spans = [
            _BatchRange(int(match[1]), int(match[2])) for match in matches if match
        ]
        return sorted(spans, key=lambda span: (span.first, -span.last))

    def _folder(self, span: _BatchRange) -> str:
        return f"{self.path}/batches_{span.first}_to_{span.last}"

    def _stored(self, spans: Sequence[_BatchRange]) -> DataFrame:
        return self.spark.read.schema(self._stored_schema).parquet(
            *map(self._folder, spans)
        )

    def _current(self, stored_df: DataFrame, spans: Sequence[_BatchRange]) -> DataFrame:
        latest_df = self._settle(stored_df) if len(spans) > 1 else stored_df
        return latest_df.filter(~F.col("_deleted")).select(*self.schema.names)

    def _settle(self, stored_df: DataFrame) -> DataFrame:
        """Drop superseded row versions. This is a no-op for append-only tables."""
        return stored_df


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key. Batches store only changes, and the latest version wins."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        *,
        lookup_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, lookup_by=lookup_by)
        self.keys = list(keys)

    def upsert(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        *,
        delete_if: Column | None = None,
    ) -> None:
        """Upsert rows, which must be unique by key. Rows matching ``delete_if`` delete their key instead."""
        self._write_batch(
            rows, batch_id, F.lit(False) if delete_if is None else delete_if
        )

    def _settle(self, stored_df: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*stored_df.drop(*self.keys).columns), "_batch")
        return (
            stored_df.groupBy(*self.keys)
            .agg(latest.alias("latest"))
            .select(*self.keys, "latest.*")
        )


def open_keyed_table(
    spark: SparkSession,
    address: str,
    schema: str,
    keys: Sequence[str],
    wire_names: WireNames = None,
) -> KeyedTable | DocumentTable:
    """Open a table for upserts at a directory path or MongoDB URI."""
    if is_document_store(address):
        return DocumentTable(spark, address, keys, wire_names or {})
    return KeyedTable(spark, address, schema, keys)
