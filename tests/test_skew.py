"""Test the skew-handling operators that prevent a hot key from overloading a single task."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playlytics.operators.ordered import OrderedGroups
from playlytics.operators.ranking import with_row_number
from playlytics.operators.skew import (
    MIN_HOT_ROWS_SETTING,
    find_hot_keys,
    grid_join,
    salted_join,
)
from tests.builders import make_df, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    keys = ["hot"] * 60 + [None] * 40 + [f"k{i % 20}" for i in range(60)]
    return make_df(spark, key=keys, value=range(len(keys)))


def test_detects_hot_keys_in_large_input(spark, configure):
    configure({MIN_HOT_ROWS_SETTING: 5000})
    df = spark.range(60_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key")
    )
    assert collect_sorted_tuples(
        df.filter(find_hot_keys(df, "key").matches).distinct()
    ) == [(-1,)]
    assert not find_hot_keys(spark.range(60_000), "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, skewed, how):
    labels = make_df(spark, key=["hot", "hot", "k1", "absent", None], label=range(5))
    assert collect_sorted_tuples(
        salted_join(skewed, labels, "key", how)
    ) == collect_sorted_tuples(skewed.join(labels, "key", how))


@pytest.mark.parametrize(
    "left_type, right_type", [("int", "bigint"), ("bigint", "int")]
)
def test_hot_keys_match_across_integer_widths(spark, configure, left_type, right_type):
    configure({"spark.sql.shuffle.partitions": 16})
    left = spark.range(300).select(
        "id", F.greatest(F.col("id") - 200, F.lit(0)).cast(left_type).alias("key")
    )
    right = make_df(spark, key=[0, 1, 2**40]).select(
        F.col("key").try_cast(right_type), F.lit("found").alias("label")
    )
    assert collect_sorted_tuples(
        salted_join(left, right, "key")
    ) == collect_sorted_tuples(left.join(right, "key"))
    assert collect_sorted_tuples(
        grid_join(right, left, "key")
    ) == collect_sorted_tuples(right.join(left, "key"))


def test_rejects_incompatible_join_key_types(spark):
    with pytest.raises(TypeError, match="one type"):
        salted_join(make_df(spark, key=[1]), make_df(spark, key=["01"]), "key")


def test_running_count_with_hot_null_key_matches_window_function(skewed, configure):
    configure({"spark.sql.shuffle.partitions": 16})
    actual_df = (
        OrderedGroups.of(skewed, ["key"], ["value"])
        .with_count_before("before", F.lit(True))
        .rows
    )
    expected_df = skewed.withColumn(
        "before", F.row_number().over(Window.partitionBy("key").orderBy("value")) - 1
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, configure):
    configure({"spark.sql.shuffle.partitions": 16})
    joined = salted_join(skewed, make_df(spark, key=["hot"], label=[1]), "key")
    rows_per_partition = Counter(
        partition_id
        for (partition_id,) in joined.select(F.spark_partition_id()).collect()
    )
    assert rows_per_partition.total() == 60 and max(rows_per_partition.values()) < 30


def test_grid_join_matches_standard_join_when_both_sides_are_skewed(skewed):
    right = skewed.filter("value % 4 = 0").toDF("key", "other")
    assert collect_sorted_tuples(
        grid_join(skewed, right, "key")
    ) == collect_sorted_tuples(skewed.join(right, "key"))


def test_rows_are_numbered_across_partitions(spark):
    values = random.Random(1).sample(range(1000), 200)
    numbered = with_row_number(
        make_df(spark, value=values), [F.desc("value")], "place", start=0
    )
    assert dict(numbered.collect()) == {
        value: i for i, value in enumerate(sorted(values, reverse=True))
    }


def test_previous_value_and_running_count_span_hot_group_slices(spark):
    rng = random.Random(2)
    keys = [rng.choice(["hot", "hot", None, f"k{i % 7}"]) for i in range(200)]
    # The values are sparse enough that some slices contain only nulls.
    values = [i if i in (3, 4, 5, 6, 7, 190) else None for i in range(200)]
    groups = OrderedGroups.of(
        make_df(spark, key=keys, place=range(200), mark=values), ["key"], ["place"]
    )
    actual_df = (
        groups.with_previous("last", F.col("mark"))
        .with_count_before("even", F.col("place") % 2 == 0)
        .rows
    )

    expected = {}
    last_values = {}
    even_counts = Counter()
    for i, (key, value) in enumerate(zip(keys, values)):
        expected[i] = last_values.get(key), even_counts[key]
        last_values[key] = last_values.get(key) if value is None else value
        even_counts[key] += i % 2 == 0
    assert {row.place: (row.last, row.even) for row in actual_df.collect()} == expected
