"""Test audience-based artist similarity against a dense NumPy reference."""

import numpy as np
import pyarrow as pa

from playlytics.kernels.overlaps import TileOverlapCounter
from playlytics.operators.similarity import find_similar_artists
from tests.builders import make_df, history, collect_sorted_tuples
from tests.traffic import measure_shuffle_bytes


def test_artist_pairs_are_not_shuffled(spark, as_if_large):
    interactions = np.random.default_rng(3).random((40, 1200)) < 0.4
    plays = history(
        spark,
        (
            {"user_id": f"u{user}", "artist_name": f"{artist:04}"}
            for user, artist in np.argwhere(interactions)
        ),
    )
    overlaps = interactions.T @ interactions.astype(float)
    cosines = (
        overlaps / np.sqrt(np.outer(overlaps.diagonal(), overlaps.diagonal()))
    ).round(9) * (overlaps >= 2)
    np.fill_diagonal(cosines, 0)
    expected = [
        (f"{artist:04}", rank, f"{neighbor:04}", int(overlaps[artist, neighbor]))
        for artist, neighbors in enumerate(np.argsort(-cosines, kind="stable")[:, :10])
        for rank, neighbor in enumerate(neighbors, 1)
    ]

    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_sorted_tuples(find_similar_artists(plays).drop("cosine"))
    )
    assert rows == sorted(expected, key=repr)
    assert shuffle_bytes < (interactions.sum(axis=1) ** 2).sum()


def test_shuffle_bytes_per_interaction_are_bounded_for_sparse_input(spark, as_if_large):
    interactions = np.random.default_rng(4).random((3000, 160)) < 0.12
    interactions_df = make_df(
        spark, user_id=np.nonzero(interactions)[0], artist=np.nonzero(interactions)[1]
    )
    plays = interactions_df.selectExpr(
        "string(user_id) AS user_id", "format_string('%04d', artist) AS artist_name"
    )
    overlaps = interactions.T @ interactions.astype(float)
    cosines = overlaps / np.sqrt(np.outer(overlaps.diagonal(), overlaps.diagonal()))
    np.fill_diagonal(cosines, 0)
    expected = [
        (
            f"{artist:04}",
            rank,
            f"{neighbor:04}",
            int(overlaps[artist, neighbor]),
            float(cosines[artist, neighbor]),
        )
        for artist, neighbors in enumerate(
            np.argsort(-cosines.round(9), kind="stable")[:, :10]
        )
        for rank, neighbor in enumerate(neighbors, 1)
    ]

    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_sorted_tuples(find_similar_artists(plays))
    )
    assert rows == sorted(expected, key=repr)
    # Each user-artist pair is replicated to at most 16 tiles. Total shuffle size stays below one bigint per replica.
    assert shuffle_bytes / interactions.sum() < 16 * 8


def test_tile_keeps_neighbors_that_could_tie_after_rounding():
    other_sizes = [10_000_001, 10_000_001, 10_000_000, 20_000_000]
    block = {"block": 0, "ids": [0], "sizes": [1]}
    group = {
        "paired": True,
        **block,
        "other_block": 1,
        "other_ids": [1, 3, 5, 7],
        "other_sizes": other_sizes,
    }
    result = TileOverlapCounter(blocks=2, min_overlap=1, n=1, by_cosine=True).count(
        pa.Table.from_pylist([group])
    )
    assert [row["other_id"] for row in result.to_pylist() if row["id"] == 0] == [5, 1]
