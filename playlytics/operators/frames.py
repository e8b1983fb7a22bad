"""Small general-purpose DataFrame helpers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum row count for broadcasting a narrow table, such as a list of ids.
MAX_BROADCAST_ROWS = 1_000_000

# One or more column names.
Keys = str | Sequence[str]


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    With ``withColumn``, the optimizer inlines the expression into every downstream filter on the column.
    It does not inline the output of a generator.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_counts(key: Keys, *count_dfs: DataFrame) -> DataFrame:
    """Merge count tables by key, using 0 where a table lacks the key.

    This is a full outer join implemented as a single aggregation, so null keys match each other.
    """
    keys = as_list(key)
    unioned = union_all(*count_dfs)
    return unioned.groupBy(*keys).agg(
        *[total(name).alias(name) for name in unioned.columns if name not in keys]
    )


def filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe ``left_semi`` or ``left_anti`` join on all columns of ``keys``."""
    renamed_keys = keys.toDF(*[f"_other_{name}" for name in keys.columns])
    return df.join(
        renamed_keys,
        [F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in keys.columns],
        how,
    )


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))


def broadcast_if_small(df: DataFrame, row_count_bound: int) -> DataFrame:
    """Add a broadcast hint if the known upper bound on the row count is within ``MAX_BROADCAST_ROWS``."""
    return F.broadcast(df) if row_count_bound <= MAX_BROADCAST_ROWS else df


def collect_ordered_list(value: Column | str, order_by: str) -> Column:
    """Collect a group's values into an array sorted by the ``order_by`` column, which must have no ties."""
    value_col = F.col(value) if isinstance(value, str) else value
    return F.sort_array(F.collect_list(F.struct(order_by, value_col.alias("value"))))[
        "value"
    ]


def as_list(names: Keys) -> list[str]:
    """Convert one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)
