"""Recommend unplayed tracks to each user based on latent factors, popularity or item co-occurrence.

Each recommender returns one row per recommendation, with ``user_id``, ``rank``, ``track_key`` and
``score``. Even the most active users get a full list whenever enough unplayed candidates exist.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.operators.cooccurrence import closest_items
from playlytics.operators.frames import collect_ordered_list, union_all
from playlytics.operators.ranking import with_row_number, top_n_per_group
from playlytics.operators.ratings import (
    MIN_LISTENERS,
    USER_TRACK_KEYS,
    find_shared_tracks,
    user_favorites,
)
from playlytics.operators.search import VectorIndex
from playlytics.operators.skew import find_hot_keys, salted_join, salted_joins
from playlytics.operators.taste import TasteModel
from playlytics.session import shuffle_partitions
from playlytics.workspace import materialize, materialize_with

PLACES_PER_PAGE = 1024

_ID_LIMIT = 1 << 32

# Number of neighbour score contributions (votes) that one task can aggregate and rank without spilling.
_VOTES_PER_TASK = 1_000_000


def build_track_index(tracks: DataFrame, cell_size: int | None = None) -> VectorIndex:
    """Build a vector index over a model's track factors for ``recommend_top_n``."""
    return VectorIndex.by_length(_as_vectors(tracks, "track_key", "item"), cell_size)


def recommend_top_n(
    users: DataFrame,
    index: VectorIndex,
    played_tracks: DataFrame,
    n: int = 10,
    bound_scale: float = 1.0,
) -> DataFrame:
    """Return each user's top ``n`` tracks by latent factor score, excluding ``played_tracks``.

    Results are exact unless ``bound_scale`` is below 1; see ``VectorIndex.best_matches``.
    """
    excluded = played_tracks.select(*USER_TRACK_KEYS).toDF("query", "item")
    matches = index.best_matches(
        _as_vectors(users, "user_id", "query"), n, excluded, bound_scale
    )
    return matches.withColumnsRenamed({"query": "user_id", "item": "track_key"})


def recommend_top_n_approx(
    model: TasteModel, played_tracks: DataFrame, n: int = 10, bound_scale: float = 0.9
) -> DataFrame:
    """Approximate ``recommend_top_n`` at lower cost, using smaller index cells and pruning those with marginal gain."""
    cell_size = max(8 * math.isqrt(model.tracks.count()), 4 * n)
    return recommend_top_n(
        model.users,
        build_track_index(model.tracks, cell_size),
        played_tracks,
        n,
        bound_scale,
    )


def recommend_popular(
    play_counts: DataFrame, n: int = 10, min_listeners: int = MIN_LISTENERS
) -> DataFrame:
    """Return the ``n`` unplayed tracks with the most listeners for each user in ``play_counts``.

    The popularity ranking is paginated to avoid cross-joining it with users. Each user gets their first
    unplayed positions on page one, and the next page is scanned only if a page yields fewer than ``n``.
    """
    page_size = max(PLACES_PER_PAGE, n)
    tracks = find_shared_tracks(play_counts, min_listeners).withColumnRenamed(
        "listeners", "score"
    )
    ranking = with_row_number(tracks, [F.desc("score"), "track_key"], "place", start=0)
    played_by_page = (
        salted_join(
            play_counts.select(*USER_TRACK_KEYS),
            ranking.select("track_key", "place"),
            "track_key",
            "left",
        )
        .groupBy("user_id", F.floor(F.zeroifnull("place") / page_size).alias("page"))
        .agg(F.collect_list("place").alias("heard"))
    )
    played_by_page = materialize(played_by_page)
    pages = union_all(
        played_by_page.select("user_id", F.lit(0).alias("page")).distinct(),
        played_by_page.filter(page_size - F.size("heard") < n).select(
            "user_id", (F.col("page") + 1).alias("page")
        ),
    )
    played_positions = F.coalesce("heard", F.array())
    page_start = F.col("page") * page_size
    positions = F.sequence(
        page_start,
        page_start + F.least(F.size(played_positions) + n, F.lit(page_size)) - 1,
    )
    candidates = pages.join(played_by_page, ["user_id", "page"], "left").select(
        "user_id",
        F.explode(F.slice(F.array_except(positions, played_positions), 1, n)).alias(
            "place"
        ),
    )
    recommendations = salted_join(
        materialize(top_n_per_group(candidates, "user_id", ["place"], n)),
        ranking,
        "place",
    )
    return recommendations.select("user_id", "rank", "track_key", "score")


def colistening_recommendations(
    play_counts: DataFrame, n: int = 10, neighbours: int = 20, min_overlap: int = 2
) -> DataFrame:
    """Recommend unplayed tracks by item co-occurrence, with the top contributing track as ``because_key``.

    Each played track adds its shared listener count to the score of each of its nearest ``neighbours``.
    These contributions far outnumber the plays, so they are shuffled as one list of integer IDs per track
    and aggregated within each user's partition. Track keys are joined back only for the top ``n``.
    """
    interactions, metrics = materialize_with(
        play_counts.select(*USER_TRACK_KEYS).toDF("group", "item"), pairs=F.count("*")
    )
    neighbour_entry = F.struct(
        F.col("other_id").cast("int").alias("other_id"),
        F.col("overlap").cast("int").alias("overlap"),
    )
    # Add each track to its own neighbour list with a null weight, which marks it as already played.
    self_entry = F.struct(
        F.col("id").cast("int").alias("other_id"),
        F.lit(None).cast("int").alias("overlap"),
    )
    neighbour_lists = materialize(
        closest_items(interactions, neighbours, min_overlap)
        .groupBy("id", "item")
        .agg(
            F.array_append(F.collect_list(neighbour_entry), self_entry).alias("ballot")
        )
        .select("id", "item", "ballot.other_id", "ballot.overlap")
    )

    def join_neighbours(df: DataFrame) -> DataFrame:
        return (
            salted_join(df, neighbour_lists, "item")
            .drop("item")
            .withColumnRenamed("group", "user_id")
        )

    num_partitions = max(
        shuffle_partitions(play_counts.sparkSession),
        math.ceil(metrics["pairs"] * neighbours / _VOTES_PER_TASK),
    )
    hot_keys = find_hot_keys(interactions, "group")
    ranked = _top_candidates_by_votes(
        join_neighbours(
            interactions.filter(~hot_keys.matches) if hot_keys else interactions
        ).repartition(num_partitions, "user_id"),
        n,
    )
    if hot_keys:
        # Users with too many rows for one task are partitioned by user and candidate instead.
        ranked = union_all(
            ranked,
            _top_candidates_by_votes(
                join_neighbours(interactions.filter(hot_keys.matches)), n
            ),
        )
    track_lookup = neighbour_lists.select("id", "item")
    return salted_joins(
        materialize(ranked),
        (track_lookup.toDF("other_id", "track_key"), "other_id"),
        (track_lookup.toDF("because_id", "because_key"), "because_id"),
    ).select("user_id", "rank", "track_key", "score", "because_key")


def exclude_played_tracks(candidates: DataFrame, played_tracks: DataFrame) -> DataFrame:
    """Remove candidates that the user has already played."""
    return candidates.join(played_tracks, list(USER_TRACK_KEYS), "left_anti")


def rank_candidates(
    candidates: DataFrame, n: int = 10, key: str = "track_key"
) -> DataFrame:
    """Return each user's top ``n`` candidates by ``score``, breaking ties by ascending ``key``."""
    return top_n_per_group(candidates, "user_id", [F.desc("score"), key], n)


def label_candidates(ranked: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each recommended track's display names."""
    return salted_join(ranked, labels, "track_key", "left")


def nest_recommendations(labelled: DataFrame) -> DataFrame:
    """Build one document per user, with a ``recommendations`` array in rank order."""
    entry = F.struct("track_key", "artist_name", "track_name", "score")
    return labelled.groupBy("user_id").agg(
        collect_ordered_list(entry, "rank").alias("recommendations")
    )


def build_recommendation_documents(
    ranked: DataFrame, labels: DataFrame, computed_at: str
) -> DataFrame:
    """Build the taste model's serving documents, with scores rounded to four decimals and the run timestamp."""
    labelled = label_candidates(ranked.withColumn("score", F.round("score", 4)), labels)
    return nest_recommendations(labelled).withColumn("computed_at", F.lit(computed_at))


def unnest_recommendations(documents: DataFrame) -> DataFrame:
    """Explode stored documents into one row per recommendation, with its ``rank``."""
    other_cols = documents.drop("user_id", "recommendations").columns
    entries = documents.select(
        "*", F.posexplode("recommendations").alias("index", "entry")
    )
    return entries.select(
        "user_id", (F.col("index") + 1).alias("rank"), "entry.*", *other_cols
    )


def preview(
    documents: DataFrame, ratings: DataFrame, user_id: str | None = None, n: int = 5
) -> DataFrame:
    """Return one user's top ``n`` favorites and stored recommendations. Defaults to the lowest ``user_id``."""
    if user_id is None:
        user_id = documents.agg(F.min("user_id")).first()[0]
    user_filter = F.col("user_id") == F.lit(user_id)
    favorites = user_favorites(ratings.filter(user_filter), n)
    recommended = unnest_recommendations(documents.filter(user_filter)).filter(
        F.col("rank") <= n
    )
    return union_all(
        favorites.withColumn("kind", F.lit("favorite")),
        recommended.withColumn("kind", F.lit("recommended")),
    ).select("user_id", "kind", "rank", "track_key", "plays", "score")


def _top_candidates_by_votes(neighbour_lists: DataFrame, n: int) -> DataFrame:
    """Return each user's top ``n`` unplayed candidates by total listener overlap."""
    candidates = (
        neighbour_lists.select(
            "user_id", "id", F.inline(F.arrays_zip("other_id", "overlap"))
        )
        .groupBy("user_id", "other_id")
        .agg(
            F.sum("overlap").alias("score"),
            _argmax_id("id", "overlap").alias("because_id"),
            F.bool_or(F.isnull("overlap")).alias("is_heard"),
        )
    )
    return rank_candidates(
        candidates.filter(~F.col("is_heard")).drop("is_heard"), n, key="other_id"
    )


def _argmax_id(id_col: str, weight: str) -> Column:
    """Compute ``max_by``, breaking ties by lowest ID. Packing both into one integer avoids a sort-based aggregate."""
    return F.pmod(
        F.min(F.col(id_col) - F.col(weight).cast("bigint") * _ID_LIMIT), _ID_LIMIT
    )


def _as_vectors(factors: DataFrame, key: str, key_alias: str) -> DataFrame:
    return factors.select(
        F.col(key).alias(key_alias),
        F.col("factors").cast("array<double>").alias("vector"),
    )
