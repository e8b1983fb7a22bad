"""Ranking and top-N operators that avoid sorting a whole table in a single task."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlytics.operators.frames import Keys, as_list
from playlytics.workspace import materialize_with

Order = Sequence[Column | str]

# Number of low bits in which `monotonically_increasing_id` stores the row's index within its partition.
_ROW_BITS = 33


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)


def top_n(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows with a leading one-based ``rank``. Each task emits only its local top ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def top_n_per_group(
    df: DataFrame, group_by: Keys, order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with a one-based ``rank`` after the grouping columns.

    Spark applies the limit in each task before the shuffle, which bounds the rows shuffled for a hot key.
    """
    keys = as_list(group_by)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    other_cols = [name for name in df.columns if name not in keys]
    return df.select(*keys, rank.alias("rank"), *other_cols).filter(F.col("rank") <= n)


def with_row_number(
    df: DataFrame, order_by: Order, name: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers following ``order_by``, which must have no ties.

    The table is sorted across the cluster and materialized to keep its partitions stable. Each row's local
    index is then offset by the sizes of the preceding partitions. Only those sizes are collected to the driver.
    """
    indexed, metrics = materialize_with(
        df.orderBy(*order_by).withColumns(
            {"_part": F.spark_partition_id(), name: row_index_in_partition()}
        ),
        last_part=F.zeroifnull(F.max("_part")),
    )
    preceding_partitions = range(metrics["last_part"])
    partition_sizes = (
        dict(indexed.groupBy("_part").count().collect()) if preceding_partitions else {}
    )
    offsets = itertools.accumulate(
        (partition_sizes.get(part, 0) for part in preceding_partitions), initial=start
    )
    partition_offset = F.expr(f"array({', '.join(map(str, offsets))})")[F.col("_part")]
    return indexed.select(*df.columns, (partition_offset + F.col(name)).alias(name))
