"""Approximate aggregations using mergeable, bounded-size sketches, for metrics too costly to compute exactly."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.operators.charts import count_plays
from playlytics.operators.plays import with_artist, with_utc_datetime
from playlytics.session import shuffle_partitions

# A distinct-count sketch keeps up to 2**13 hashes: at most 64 KB, for a standard error of 1.1%.
_SKETCH_BITS = 13


def distinct_sketch(value: Column | str) -> Column:
    """Return an aggregate expression that builds a Theta sketch of the distinct non-null values.

    The sketch keeps the smallest hashes. It is exact up to its capacity and unaffected by duplicates
    or row order. Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.theta_sketch_agg(
        F.when(F.isnotnull(value), F.xxhash64(value)), _SKETCH_BITS
    )


def build_audience_sketches(plays: DataFrame) -> DataFrame:
    """Return the exact ``plays`` count and an ``audience`` sketch of distinct listeners per artist and ``month``."""
    return (
        with_utc_datetime(with_artist(plays))
        .groupBy("artist", F.substring("played_at", 1, len("yyyy-mm")).alias("month"))
        .agg(F.count("*").alias("plays"), distinct_sketch("user_id").alias("audience"))
    )


def estimate_audiences(sketches: DataFrame) -> DataFrame:
    """Return play counts and estimated distinct listeners per artist, for each month and the period ``'all'``."""
    listeners = F.theta_sketch_estimate(F.theta_union_agg("audience", _SKETCH_BITS))
    return (
        sketches.withColumn("period", F.explode(F.array("month", F.lit("all"))))
        .groupBy("artist", "period")
        .agg(F.sum("plays").alias("plays"), listeners.alias("listeners"))
    )


def estimate_activity_quantiles(
    plays: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate percentiles of plays per listener, plays per track and listeners per track."""
    pair_counts = count_plays(
        plays.filter(F.isnotnull("user_id") & F.isnotnull("track_key")),
        "user_id",
        "track_key",
    )
    totals = pair_counts.groupingSets(
        [["user_id"], ["track_key"]], "user_id", "track_key"
    ).agg(F.sum("plays").alias("plays"), F.count("*").alias("partners"))
    is_track = F.isnotnull("track_key")
    measures = totals.select(
        F.when(~is_track, F.col("plays")).alias("plays_per_user"),
        F.when(is_track, F.col("plays")).alias("plays_per_track"),
        F.when(is_track, F.col("partners")).alias("listeners_per_track"),
    )
    estimates = F.percentile_approx(
        "value", [p / 100 for p in percentiles], math.ceil(1 / rank_error)
    )
    return (
        measures.unpivot([], measures.columns, "measure", "value")
        .filter(F.isnotnull("value"))
        .groupBy("measure")
        .agg(F.count("*").alias("population"), estimates.alias("estimate"))
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            "measure", "population", F.inline(F.arrays_zip("percentile", "estimate"))
        )
        .select("measure", "percentile", "population", "estimate")
    )


def find_heavy_hitter_tracks(
    plays: DataFrame, min_share: float = 0.001, max_error: float = 0.0002
) -> DataFrame:
    """Find all tracks with at least ``min_share`` of the plays in one pass, using frequent-item sketches.

    Each estimate is accurate to within ``max_error`` times the total play count. No track with a share
    below ``min_share - 2 * max_error`` is returned. Each task emits one sketch, and these are merged in
    two stages so that no single task has to merge them all.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must be positive and smaller than min_share")
    capacity = math.ceil(3.5 / max_error)
    merge_bucket = F.spark_partition_id() % shuffle_partitions(plays.sparkSession)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("track_key"), F.lit(capacity)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(capacity)
    )
    return (
        plays.withColumn("bundle", merge_bucket)
        .groupBy("bundle")
        .agg(sketch.alias("sketch"), F.count("*").alias("plays"))
        # Spark cannot merge an empty set of sketches. Group by a constant so that empty input yields no groups.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("plays").alias("total_plays"))
        .select(
            "total_plays",
            F.inline(
                F.call_function(
                    "approx_top_k_estimate", F.col("sketch"), F.lit(capacity)
                )
            ),
        )
        .filter(F.col("count") >= F.col("total_plays") * (min_share - max_error))
        .select(
            F.col("item").alias("track_key"),
            F.col("count").alias("estimated_plays"),
            "total_plays",
        )
    )
