"""Skew-tolerant window functions over the preceding rows of ordered groups."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playlytics.operators.skew import HotKeys, find_hot_keys
from playlytics.workspace import materialize

_SLICE_COLUMN = "_slice"
_UNSLICED = -1


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, ordered rows that support window functions over preceding rows.

    A regular group is one window partition. A group with a hot key is range-partitioned into slices
    that run in parallel, and each slice is joined to an aggregate of the preceding slices. There are
    at most two such aggregates per shuffle partition, so they are broadcast.
    """

    _rows: DataFrame
    _group: Sequence[str]
    _order: Sequence[str]
    _sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[str],
        hot_keys: HotKeys | None = None,
    ) -> "OrderedGroups":
        """Group ``df`` by ``group_by``. The ``order_by`` columns must have no ties within a group.

        Detecting hot keys costs an extra scan of ``df``, unless ``hot_keys`` is provided.
        """
        hot_keys = find_hot_keys(df, group_by) if hot_keys is None else hot_keys
        if hot_keys:
            range_partitioned = df.filter(hot_keys.matches).repartitionByRange(
                *group_by, *order_by
            )
            slices = materialize(
                range_partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id())
            )
            df = (
                df.filter(~hot_keys.matches)
                .withColumn(_SLICE_COLUMN, F.lit(_UNSLICED))
                .unionByName(slices)
            )
        return cls(df, group_by, order_by, bool(hot_keys))

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far."""
        return self._rows.drop(_SLICE_COLUMN)

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the last non-null ``value`` from the group's preceding rows, or null if there is none."""
        sort_key = F.when(value.isNotNull(), F.struct(*self._order))
        return self._look_back(
            name,
            value,
            running=lambda column: F.last(column, ignorenulls=True),
            per_slice=F.max_by(value, sort_key),
            combine=F.coalesce,
        )

    def with_count_before(self, name: str, condition: Column) -> "OrderedGroups":
        """Add a running count of the group's preceding rows that satisfy ``condition``."""
        return self._look_back(
            name,
            condition.cast("bigint"),
            running=F.sum,
            per_slice=F.count_if(condition),
            combine=lambda slice_count, prefix_count: F.zeroifnull(slice_count)
            + F.zeroifnull(prefix_count),
        )

    def _look_back(
        self,
        name: str,
        value: Column,
        running: Callable[[Column], Column],
        per_slice: Column,
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        df = self._rows
        partition_by = list(self._group)
        prefix_value = F.lit(None)
        if self._sliced:
            partition_by = [*self._group, _SLICE_COLUMN]
            prefix_value = F.col("_carried")
            slice_aggs = (
                df.filter(F.col(_SLICE_COLUMN) != _UNSLICED)
                .groupBy(*partition_by)
                .agg(per_slice.alias("_own"))
            )
            prefix_expr = (
                running(F.col("_own"))
                .over(_preceding_rows_window(self._group, [_SLICE_COLUMN]))
                .alias("_carried")
            )
            # Struct equality is null-safe per field, so groups with a null key also match their aggregates.
            prefix_aggs = F.broadcast(
                slice_aggs.select(F.struct(*partition_by).alias("_for"), prefix_expr)
            )
            df = df.join(
                prefix_aggs, F.struct(*partition_by) == F.col("_for"), "left"
            ).drop("_for")
        df = df.withColumn(
            name, running(value).over(_preceding_rows_window(partition_by, self._order))
        )
        return replace(
            self,
            _rows=df.withColumn(name, combine(F.col(name), prefix_value)).drop(
                "_carried"
            ),
        )


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
