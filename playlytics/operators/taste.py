"""The taste model: implicit-feedback matrix factorisation (Hu, Koren and Volinsky, ICDM 2008)."""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.functions import vectors
from playlytics.kernels.vectors import solve_systems
from playlytics.operators.frames import collect_ordered_list
from playlytics.operators.ranking import top_n, top_n_per_group
from playlytics.operators.ratings import RatingMatrix, union_users_and_tracks
from playlytics.operators.search import VectorIndex
from playlytics.operators.skew import find_hot_keys, salted_join
from playlytics.workspace import materialize

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for alternating least squares (ALS). A rated pair has confidence ``1 + alpha * rating``.

    ``blocks`` sets the training parallelism; allow roughly one block per 20 million pairs. Like the seed,
    it affects random initialisation, so identical settings give identical factors on any cluster.
    """

    rank: int = 10
    iterations: int = 10
    regularisation: float = 0.1
    seed: int = 42
    alpha: float = 1.0
    blocks: int = 8


@dataclass(frozen=True)
class TasteModel:
    """Latent factors, one row per listener and per track: ``kind``, ``entity``, rated ``pairs`` and ``factors``."""

    factors: DataFrame
    settings: ModelSettings

    @property
    def users(self) -> DataFrame:
        """The user factors, keyed by ``user_id``."""
        return self._of_kind("user", "user_id")

    @property
    def tracks(self) -> DataFrame:
        """The track factors, keyed by ``track_key``."""
        return self._of_kind("track", "track_key")

    def _of_kind(self, kind: str, key: str) -> DataFrame:
        return self.factors.filter(F.col("kind") == kind).select(
            F.col("entity").alias(key), "pairs", "factors"
        )


def fit_taste_model(
    matrix: RatingMatrix, settings: ModelSettings = ModelSettings()
) -> TasteModel:
    """Factorise the rating matrix with ALS. Return an empty model if there are no ratings."""
    if not matrix.pair_count:
        empty_entities = union_users_and_tracks(matrix.users, matrix.tracks).drop("idx")
        return TasteModel(
            empty_entities.withColumn("factors", F.lit(None).cast("array<float>")),
            settings,
        )

    user_ids = matrix.users.select("user_id", F.col("idx").alias("user_idx"))
    als_model = ALS(
        userCol="user_idx",
        itemCol="track_idx",
        implicitPrefs=True,
        rank=settings.rank,
        maxIter=settings.iterations,
        regParam=settings.regularisation,
        alpha=settings.alpha,
        seed=settings.seed,
        numUserBlocks=settings.blocks,
        numItemBlocks=settings.blocks,
        checkpointInterval=5,
    ).fit(salted_join(matrix.ratings, user_ids, "user_id"))

    users = matrix.users.join(als_model.userFactors.toDF("idx", "factors"), "idx")
    tracks = matrix.tracks.join(als_model.itemFactors.toDF("idx", "factors"), "idx")
    return TasteModel(
        materialize(union_users_and_tracks(users, tracks).drop("idx")), settings
    )


def compute_gram_matrix(model: TasteModel) -> np.ndarray:
    """Compute the ``rank`` by ``rank`` Gram matrix: the sum of the outer products of all track factors."""
    rank = model.settings.rank
    sums = (
        _explode_factors(model.tracks)
        .groupBy("row")
        .agg(F.array(*_outer_product_row_sums(F.lit(1.0), rank)).alias("sums"))
    )
    gram = np.zeros((rank, rank))
    for record in sums.collect():
        gram[record.row] = record.sums
    return gram


def fold_in(
    ratings: DataFrame, model: TasteModel, gram: np.ndarray | None = None
) -> DataFrame:
    """Solve for the factors that minimise the model's loss for each listener in ``ratings``, with track factors fixed.

    Ratings of unknown tracks are ignored; ``pairs`` counts the rest. A rating's contribution to the normal
    equations is ``rank`` times the size of its track's factors, so ratings are repartitioned by listener
    before the outer products are expanded. Hot listeners are salted across several tasks. Pass the
    result of ``compute_gram_matrix`` as ``gram`` when folding in repeatedly.
    """
    settings = model.settings
    gram_matrix = compute_gram_matrix(model) if gram is None else gram
    with_factors = salted_join(
        ratings.select("user_id", "track_key", "rating"),
        model.tracks.drop("pairs"),
        "track_key",
    )
    hot = find_hot_keys(ratings, "user_id")
    salt_cols = (
        {"piece": F.when(hot.matches, F.pmod(F.xxhash64("track_key"), hot.pieces))}
        if hot
        else {}
    )
    repartitioned = (
        with_factors.withColumns(salt_cols)
        .drop("track_key")
        .repartition("user_id", *salt_cols)
    )
    extra_confidence = settings.alpha * F.col("rating")
    equation = F.array(
        *_outer_product_row_sums(extra_confidence, settings.rank),
        F.sum((1 + extra_confidence) * F.col("factor"))
    )
    system = F.flatten(collect_ordered_list("equation", "row"))
    solve_udf = F.arrow_udf(
        lambda systems, penalties: solve_systems(systems, penalties, gram_matrix),
        "array<float>",
    )
    return (
        _explode_factors(repartitioned)
        .groupBy("user_id", "row")
        .agg(equation.alias("equation"), F.count("*").alias("pairs"))
        .groupBy("user_id")
        .agg(system.alias("system"), F.max("pairs").alias("pairs"))
        # As in training, regularisation is scaled by the listener's rating count.
        .select(
            "user_id",
            "pairs",
            solve_udf("system", settings.regularisation * F.col("pairs")).alias(
                "factors"
            ),
        )
    )


def find_similar_tracks(
    model: TasteModel, n: int = 10, cell_size: int | None = None
) -> DataFrame:
    """Return each track's ``n`` nearest neighbours, excluding itself, by the cosine similarity of their factors.

    Tracks with the same listeners have the same factors. Each distinct normalised vector is queried only
    once, and only its first ``n + 1`` keys are indexed, since ties are broken by the smallest key.
    """
    tracks = materialize(
        model.tracks.select(
            "track_key", vectors.l2_normalize("factors").alias("vector")
        )
    )
    candidates = materialize(
        top_n_per_group(tracks.toDF("item", "vector"), "vector", ["item"], n + 1)
    )
    queries = candidates.filter(F.col("rank") == 1).select(
        F.col("item").alias("query"), "vector"
    )
    matches = VectorIndex.by_direction(candidates.drop("rank"), cell_size).best_matches(
        queries, n + 1
    )
    # Rounding error can push a cosine just above 1. Clamping creates new ties, so the lists are sorted afterwards.
    cosine = F.greatest(F.least("score", F.lit(1.0)), F.lit(-1.0))
    match = F.struct(-cosine, "item", cosine.alias("similarity"))
    neighbour_lists = matches.groupBy("query").agg(
        F.sort_array(F.collect_list(match)).alias("near")
    )

    top_neighbours = F.slice(
        F.filter("near", lambda neighbour: neighbour["item"] != F.col("track_key")),
        1,
        n,
    )
    return (
        salted_join(tracks, neighbour_lists.join(queries, "query"), "vector")
        .select("track_key", F.posexplode(top_neighbours).alias("index", "match"))
        .select("track_key", F.col("index") + 1, "match.item", "match.similarity")
        .toDF("track_key", "rank", "other_key", "similarity")
    )


def cluster_listeners(
    model: TasteModel, segments: int = 8, max_iterations: int = 300
) -> DataFrame:
    """Cluster listeners with k-means on their L2-normalised factors. Segment 1 is the largest."""
    user_vectors = model.users.select(
        "user_id", vectors.l2_normalize("factors").alias("taste")
    )
    user_vectors = user_vectors.withColumn("features", array_to_vector("taste"))
    if user_vectors.isEmpty():
        clustered = user_vectors.withColumn("prediction", F.lit(0))
    else:
        kmeans_model = KMeans(
            k=segments, seed=model.settings.seed, maxIter=max_iterations
        ).fit(user_vectors)
        if kmeans_model.summary.numIter >= max_iterations:
            _log.warning(
                "The taste segments had not settled after %d iterations", max_iterations
            )
        clustered = kmeans_model.transform(user_vectors)

    clusters = clustered.groupBy("prediction").agg(
        F.count("*").alias("size"),
        F.min("user_id").alias("first_user"),
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean"),
    )
    ranked_clusters = top_n(clusters, [F.desc("size"), "first_user"], segments)
    return clustered.join(F.broadcast(ranked_clusters), "prediction").select(
        "user_id",
        F.col("rank").alias("segment"),
        "taste",
        vectors.distance("taste", "mean").alias("distance"),
    )


def _explode_factors(df: DataFrame) -> DataFrame:
    return df.select(
        "*", F.posexplode(F.col("factors").cast("array<double>")).alias("row", "factor")
    )


def _outer_product_row_sums(weight: Column, rank: int) -> list[Column]:
    return [
        F.sum(weight * F.col("factor") * F.col("factors")[column])
        for column in range(rank)
    ]
