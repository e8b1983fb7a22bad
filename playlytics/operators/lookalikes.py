"""Find users with nearly identical track sets using MinHash LSH and exact Jaccard verification."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.operators.frames import union_all
from playlytics.operators.skew import grid_join, salted_join
from playlytics.session import shuffle_partitions
from playlytics.workspace import materialize, materialize_with

# Approximate Jaccard similarity of two unrelated users. LSH bands are sized so that such pairs rarely collide.
_UNRELATED_JACCARD = 0.02
_TRACKS_PER_CHUNK = 10_000


def similar_listeners(
    plays: DataFrame,
    min_jaccard: float = 0.5,
    min_tracks: int = 20,
    miss_rate: float = 0.005,
) -> DataFrame:
    """Return user pairs whose track sets have a Jaccard similarity of at least ``min_jaccard``.

    Reported metrics are exact. ``miss_rate`` is the false negative rate for pairs at the threshold;
    more similar pairs are missed far less often. Identical track sets are deduplicated before the search.
    """
    user_tracks = materialize(plays.select("user_id", "track_key").dropna().distinct())
    digests = [F.bit_xor(F.xxhash64(F.lit(seed), "track_key")) for seed in range(2)]
    users = materialize(
        user_tracks.groupBy("user_id")
        .agg(
            F.count("*").alias("size"), F.array(F.count("*"), *digests).alias("digest")
        )
        .filter(F.col("size") >= min_tracks)
    )
    track_sets, metrics = materialize_with(
        users.groupBy("digest").agg(
            F.min("user_id").alias("set"), F.min("size").alias("size")
        ),
        sets=F.count("*"),
    )
    set_tracks = materialize(
        salted_join(
            user_tracks.toDF("set", "track_key"), track_sets.drop("digest"), "set"
        )
    )

    candidates = _find_candidate_pairs(
        set_tracks,
        min_jaccard,
        *_choose_lsh_params(metrics["sets"], min_jaccard, miss_rate),
    )
    self_pairs = track_sets.select(
        "set",
        F.col("set").alias("other"),
        F.col("size").alias("shared"),
        F.lit(1.0).alias("jaccard"),
    )
    similar_sets = materialize(
        union_all(
            _count_shared_tracks(candidates, set_tracks).filter(
                F.col("jaccard") >= min_jaccard
            ),
            self_pairs,
        )
    )

    set_users = materialize(
        salted_join(users, track_sets.drop("size"), "digest").select("set", "user_id")
    )
    pairs = grid_join(
        grid_join(similar_sets, set_users, "set"),
        set_users.toDF("other", "other_user"),
        "other",
    )
    return pairs.filter(
        (F.col("set") != F.col("other")) | (F.col("user_id") < F.col("other_user"))
    ).select(
        F.least("user_id", "other_user").alias("user_a"),
        F.greatest("user_id", "other_user").alias("user_b"),
        F.col("shared").alias("shared_tracks"),
        "jaccard",
    )


def _choose_lsh_params(
    num_sets: int, min_jaccard: float, miss_rate: float
) -> tuple[int, int]:
    """Return the band count and hashes per band that keep false positives linear in ``num_sets``."""
    hashes_per_band = 1 + math.ceil(math.log(max(num_sets, 2), 1 / _UNRELATED_JACCARD))
    return (
        math.ceil(-math.log(miss_rate) / min_jaccard**hashes_per_band),
        hashes_per_band,
    )


def _find_candidate_pairs(
    set_tracks: DataFrame, min_jaccard: float, num_bands: int, hashes_per_band: int
) -> DataFrame:
    """Return set pairs that share an LSH bucket and pass the size ratio filter, with the smaller set first."""
    chunk_id = F.pmod("track", F.ceil(F.col("size") / _TRACKS_PER_CHUNK))
    min_hashes = [
        F.min(F.xxhash64(F.col("track"), F.col("band") * hashes_per_band + index))
        for index in range(hashes_per_band)
    ]
    buckets = materialize(
        set_tracks.select("set", "size", F.xxhash64("track_key").alias("track"))
        # Co-locate each set's tracks so that the per-band rows are partially aggregated before the shuffle.
        .repartition(shuffle_partitions(set_tracks.sparkSession), "set", chunk_id)
        .withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1))))
        .groupBy("set", "size", "band")
        .agg(F.xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )
    is_smaller = F.struct("size", "set") < F.struct(
        F.col("other_size").alias("size"), F.col("other").alias("set")
    )
    return materialize(
        grid_join(buckets, buckets.toDF("other", "other_size", "bucket"), "bucket")
        .filter(is_smaller & (F.col("size") / F.col("other_size") >= min_jaccard))
        .drop("bucket")
        .distinct()
    )


def _count_shared_tracks(candidates: DataFrame, set_tracks: DataFrame) -> DataFrame:
    """Compute each pair's overlap and Jaccard similarity by semi-joining the smaller set's tracks to the other's."""
    tracks = set_tracks.select("set", "track_key")
    shared_count = F.count("*")
    return (
        grid_join(candidates, tracks, "set")
        .join(tracks.toDF("other", "track_key"), ["other", "track_key"], "left_semi")
        .groupBy("set", "other", "size", "other_size")
        .agg(
            shared_count.alias("shared"),
            (shared_count / (F.col("size") + F.col("other_size") - shared_count)).alias(
                "jaccard"
            ),
        )
        .drop("size", "other_size")
    )
