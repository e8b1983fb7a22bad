"""Entity resolution for keys that refer to the same track."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.functions.text import KEY_SEPARATOR, is_non_empty
from playlytics.operators.charts import count_plays
from playlytics.operators.frames import union_all
from playlytics.operators.graphs import connected_components, relabel
from playlytics.operators.plays import filter_named_plays
from playlytics.operators.skew import salted_join, salted_joins
from playlytics.workspace import materialize, materialize_with

_MAX_EDITS = 2


def identity_clusters(plays: DataFrame) -> DataFrame:
    """Cluster track keys that are linked, directly or transitively, by a shared track id.

    Returns every key with its cluster's canonical (most played) key, key count and play count.
    """
    play_counts = materialize(
        count_plays(filter_named_plays(plays), "track_key", "track_id")
    )
    keys_with_ids = play_counts.filter(is_non_empty("track_id")).select(
        F.col("track_key").alias("source"), "track_id"
    )
    # Link each key to the smallest key with the same id, which connects them without generating all pairs.
    min_keys = keys_with_ids.groupBy("track_id").agg(F.min("source").alias("target"))
    edges = salted_join(keys_with_ids, min_keys, "track_id").filter(
        F.col("source") != F.col("target")
    )
    clusters = connected_components(
        materialize(edges.select("source", "target").distinct())
    )

    keys = play_counts.groupBy("track_key").agg(F.sum("plays").alias("plays"))
    keys = materialize(
        relabel(keys.withColumn("cluster", F.col("track_key")), "cluster", clusters)
    )
    cluster_stats = keys.groupBy("cluster").agg(
        F.min_by("track_key", F.struct(-F.col("plays"), "track_key")).alias(
            "canonical_key"
        ),
        F.count("*").alias("cluster_keys"),
        F.sum("plays").alias("cluster_plays"),
    )
    return salted_join(keys, cluster_stats, "cluster").drop("cluster")


def near_duplicate_tracks(plays: DataFrame, min_title_length: int = 8) -> DataFrame:
    """Return all pairs of keys with the same artist whose titles have an edit distance of one or two.

    When a title is split into segments, two edits affect at most two of them. Near duplicates therefore
    share a signature built from the remaining segments, which serves as the blocking key. Titles in
    oversized buckets, such as a long numbered series, are split into finer segments to separate them
    before they are compared. No matching pair is missed in either case.
    """
    artist = F.substring_index("track_key", KEY_SEPARATOR, 1)
    title = F.substr("track_key", F.length(artist) + len(KEY_SEPARATOR) + 1)
    titles = materialize(
        count_plays(
            plays.filter(F.col("track_key").contains(KEY_SEPARATOR)), "track_key"
        )
        .select(
            "*",
            artist.alias("artist"),
            title.alias("title"),
            F.monotonically_increasing_id().alias("id"),
        )
        .filter(is_non_empty("artist") & (F.length("title") >= min_title_length))
    )

    def build_lookup(alias: str) -> DataFrame:
        return titles.select(
            F.col("id").alias(f"{alias}_id"),
            F.struct("track_key", "title", "plays").alias(alias),
        )

    candidates = salted_joins(
        _find_candidate_pairs(titles),
        (build_lookup("one"), "one_id"),
        (build_lookup("other"), "other_id"),
    )
    track_a = F.least("one", "other")
    track_b = F.greatest("one", "other")
    return candidates.select(
        track_a["track_key"].alias("key_a"),
        track_b["track_key"].alias("key_b"),
        F.levenshtein("one.title", "other.title", _MAX_EDITS).alias("distance"),
        track_a["plays"].alias("plays_a"),
        track_b["plays"].alias("plays_b"),
    ).filter(F.col("distance") > 0)


def _find_candidate_pairs(titles: DataFrame) -> DataFrame:
    """Return distinct ``one_id`` and ``other_id`` candidate pairs that include every near duplicate."""
    candidate_dfs, num_segments = [], _MAX_EDITS + 1
    while True:
        signatures = materialize(_compute_signatures(titles, num_segments))
        # A bucket is oversized when pairwise comparison would cost more than splitting into finer segments.
        is_oversized = F.col("size") > len(_edit_patterns(2 * num_segments))
        buckets, metrics = materialize_with(
            signatures.groupBy("signature")
            .agg(F.count("*").alias("size"), F.bool_or("unshifted").alias("anchored"))
            .filter(F.col("anchored") & (F.col("size") > 1)),
            crowded=F.count_if(is_oversized),
        )
        small_bucket_rows = salted_join(
            signatures,
            buckets.filter(~is_oversized).select("signature"),
            "signature",
            "left_semi",
        )
        anchors = small_bucket_rows.filter("unshifted").select(
            "signature", F.col("id").alias("anchor")
        )
        candidate_dfs.append(
            small_bucket_rows.join(anchors, "signature").filter(
                F.col("id") != F.col("anchor")
            )
        )
        if not metrics["crowded"]:
            break
        oversized_bucket_rows = salted_join(
            signatures,
            buckets.filter(is_oversized).select("signature"),
            "signature",
            "left_semi",
        )
        titles = materialize(
            titles.join(
                oversized_bucket_rows.select("id").distinct(), "id", "left_semi"
            )
        )
        num_segments *= 2

    ordered_ids = F.least("id", "anchor").alias("one_id"), F.greatest(
        "id", "anchor"
    ).alias("other_id")
    return materialize(union_all(*candidate_dfs).select(*ordered_ids).distinct())


def _edit_patterns(num_segments: int) -> list[tuple[int, int, int, int]]:
    """List the edit patterns that do not shorten a title, as two segment indices and their length changes."""
    deltas = range(-_MAX_EDITS, _MAX_EDITS + 1)
    return [
        (first, second, first_delta, second_delta)
        for first, second in itertools.combinations(range(num_segments), 2)
        for first_delta, second_delta in itertools.product(deltas, deltas)
        if abs(first_delta) + abs(second_delta) <= _MAX_EDITS
        and first_delta + second_delta >= 0
        and (first_delta == 0 or second > first + 1)
    ]


def _compute_signatures(titles: DataFrame, num_segments: int) -> DataFrame:
    """Hash each title's unedited segments for every edit pattern, treating the title as the result of those edits."""
    patterns_sql = ", ".join(
        f"struct{pattern}" for pattern in _edit_patterns(num_segments)
    )
    first_delta = F.col("early")
    second_delta = F.col("late")
    original_length = F.col("length") - first_delta - second_delta

    def get_offset(segment: Column | int) -> Column:
        return F.floor(original_length * segment / num_segments).cast("int")

    def slice_title(
        begin: Column | int, end: Column | int, shift: Column | int
    ) -> Column:
        return F.substr(
            "title", get_offset(begin) + shift + 1, get_offset(end) - get_offset(begin)
        )

    first, second = F.col("first"), F.col("second")
    unedited_parts = (
        slice_title(0, first, 0),
        slice_title(first + 1, second, first_delta),
        slice_title(second + 1, num_segments, first_delta + second_delta),
    )
    return (
        titles.select(
            "id",
            "title",
            F.xxhash64("artist").alias("artist"),
            F.length("title").alias("length"),
        )
        .select(
            "*",
            F.inline(F.expr(f"array({patterns_sql})")).alias(
                "first", "second", "early", "late"
            ),
        )
        .select(
            "id",
            F.xxhash64("artist", original_length, first, second, *unedited_parts).alias(
                "signature"
            ),
            ((first_delta == 0) & (second_delta == 0)).alias("unshifted"),
        )
    )
