"""Hot key detection and salted joins for skewed data.

A shared account or a hit track can make up a third of a table. Aggregations handle this through
map-side partial aggregation. Joins do not, and adaptive query execution does not split a skewed join
when one side is an aggregate on the join key, which is the usual case here.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from playlytics.operators.frames import Keys, as_list
from playlytics.session import is_broadcast, is_small, shuffle_partitions

# A key with fewer rows than this is never worth splitting.
MIN_HOT_ROWS_SETTING = "spark.playlytics.minHotKeyRows"
_DEFAULT_MIN_HOT_ROWS = 50_000

# Key counts are estimated from a sample sized to contain about this many rows of the smallest hot key.
_SAMPLES_PER_HOT_KEY = 100


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a table's hot keys, and the number of salt buckets that the hottest key needs."""

    columns: list[str]
    hashes: Sequence[int] = ()
    pieces: int = 1

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def matches(self) -> Column:
        """A predicate that is true for rows with a hot key."""
        return self.holds(self.columns)

    def holds(self, key: Sequence[Column | str]) -> Column:
        """Test whether ``key`` is hot. Hashes are type-sensitive, so its types must match the table's key columns."""
        return F.xxhash64(*key).isin(list(self.hashes))


def find_hot_keys(df: DataFrame, key: Keys) -> HotKeys:
    """Find the keys whose row count exceeds half the size of an average shuffle partition.

    There are at most two per partition, regardless of table size. Sampled counts are sufficient
    because they only affect partitioning, never correctness.
    """
    spark, columns = df.sparkSession, as_list(key)
    if is_small(df):
        return HotKeys(columns)
    min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS)))
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    sample = df.select(F.xxhash64(*columns).alias("hash")).sample(fraction, seed=0)
    max_keys = 2 * shuffle_partitions(spark)
    # The rollup adds a grand total row, which sorts first.
    counts = (
        sample.rollup("hash")
        .agg(F.count("*").alias("size"))
        .orderBy(F.desc("size"), "hash")
        .take(max_keys + 1)
    )
    bucket_size = counts[0].size / max_keys if counts else 0
    hot = [
        row for row in counts[1:] if row.size > max(bucket_size, min_rows * fraction)
    ]
    return HotKeys(
        columns,
        [row.hash for row in hot],
        math.ceil(hot[0].size / bucket_size) if hot else 1,
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join, salting the hot keys of ``left`` to spread them across tasks.

    The salt is a hash of the whole row, so ``left`` should contain no large groups of duplicate rows;
    aggregate those first. Only the rows of ``right`` that match a hot key are replicated, once per
    salt value. Detecting hot keys costs an extra scan of ``left``, unless ``hot`` is given.
    Join keys must have the same type on both sides, although integer widths may differ.
    """
    keys = as_list(on)
    _validate_join_key_types(left, right, keys)
    hot = _find_join_hot_keys(left, right, keys) if hot is None else hot
    if not hot:
        return left.join(right, keys, how)
    left, right = _salt_and_replicate(left, right, hot, "_salt")
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def salted_joins(
    df: DataFrame, *lookups: tuple[DataFrame, Keys], how: str = "inner"
) -> DataFrame:
    """Join each lookup table to ``df`` on its own join key. Hot keys are detected on the original ``df``."""
    joined = df
    for lookup, on in lookups:
        joined = salted_join(
            joined, lookup, on, how, _find_join_hot_keys(df, lookup, on)
        )
    return joined


def grid_join(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys on either side."""
    keys = as_list(on)
    left_hot_keys = find_hot_keys(left, keys)
    right_hot_keys = find_hot_keys(right, keys)
    if right_hot_keys:
        right, left = _salt_and_replicate(right, left, right_hot_keys, "_column")
        keys = [*keys, "_column"]
    return salted_join(left, right, keys, hot=left_hot_keys).drop("_column")


def _find_join_hot_keys(left: DataFrame, right: DataFrame, on: Keys) -> HotKeys:
    """Return the hot keys of ``left``, or no keys if Spark will use a broadcast join, which needs no salting."""
    return HotKeys(as_list(on)) if is_broadcast(right) else find_hot_keys(left, on)


def _salt_and_replicate(
    skewed: DataFrame, other: DataFrame, hot: HotKeys, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    salt_buckets = F.when(hot.matches, hot.pieces).otherwise(1)
    replicas = F.when(
        hot.holds([_cast_key_like(skewed, other, name) for name in hot.columns]),
        hot.pieces,
    ).otherwise(1)
    return (
        skewed.withColumn(
            salt_col, F.pmod(F.xxhash64(*skewed.columns), salt_buckets).cast("int")
        ),
        other.withColumn(salt_col, F.explode(F.sequence(F.lit(0), replicas - 1))),
    )


def _cast_key_like(reference: DataFrame, df: DataFrame, name: str) -> Column:
    """Cast a key column of ``df`` to its type in ``reference``. Values that overflow become null and never match."""
    target_type = reference.schema[name].dataType
    source_type = df.schema[name].dataType
    return (
        F.col(name)
        if target_type.simpleString() == source_type.simpleString()
        else F.col(name).try_cast(target_type)
    )


def _validate_join_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    """Reject join keys that could compare equal but hash differently after a cast, regardless of table size."""
    for name in keys:
        types = left.schema[name].dataType, right.schema[name].dataType
        if (
            len(
                {
                    (
                        "integer"
                        if isinstance(dtype, IntegralType)
                        else dtype.simpleString()
                    )
                    for dtype in types
                }
            )
            > 1
        ):
            raise TypeError(
                f"Cast the key {name} to one type: it is {' and '.join(t.simpleString() for t in types)}"
            )
