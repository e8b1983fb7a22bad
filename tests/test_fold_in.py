"""Tests for shuffle volume when refreshing user factors and recommendations against a fixed model."""

import numpy as np
import pytest

from playlytics.operators.recommend import recommend_top_n, build_track_index
from playlytics.operators.taste import ModelSettings, TasteModel, fold_in
from tests.builders import make_df
from tests.traffic import measure_shuffle_bytes


@pytest.mark.parametrize("heaviest", [12, 400])
def test_fold_in_shuffles_ratings_instead_of_normal_equations(
    spark, as_if_large, configure, heaviest
):
    configure({"spark.sql.shuffle.partitions": 16})
    rng = np.random.default_rng(4)
    factors = rng.normal(size=(400, 10)).astype(np.float32)
    tracks_df = make_df(
        spark,
        kind=["track"] * 400,
        entity=map(str, range(400)),
        pairs=[2] * 400,
        factors=factors,
    )
    user_tracks = {
        str(user): rng.permutation(400)[:size]
        for user, size in enumerate([heaviest] + [12] * 300)
    }
    users, keys = zip(
        *[
            (user, str(track))
            for user, tracks in user_tracks.items()
            for track in tracks
        ]
    )
    ratings_df = make_df(spark, user_id=users, track_key=keys, rating=[1.0] * len(keys))

    rows, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: fold_in(ratings_df, TasteModel(tracks_df, ModelSettings())).collect(),
    )

    assert {row.user_id: row.pairs for row in rows} == {
        user: len(tracks) for user, tracks in user_tracks.items()
    }
    for row in rows:
        rated_factors = factors[user_tracks[row.user_id]].astype(float)
        normal_matrix = (
            factors.T @ factors.astype(float)
            + rated_factors.T @ rated_factors
            + 0.1 * len(rated_factors) * np.eye(10)
        )
        assert row.factors == pytest.approx(
            np.linalg.solve(normal_matrix, 2 * rated_factors.sum(axis=0)),
            rel=1e-5,
            abs=1e-9,
        )
    assert shuffle_bytes < 300 * len(keys)


def test_played_tracks_outside_probed_cells_are_not_shuffled(spark, as_if_large):
    key_expr = "sha2(string(id), 256) AS track_key"
    index = build_track_index(
        spark.range(2000).selectExpr(key_expr, "array(1 / (1 + id)) AS factors"),
        cell_size=16,
    )
    users_df = spark.range(20).selectExpr(
        "string(id) AS user_id", "array(1.0) AS factors"
    )
    plays_df = (
        spark.range(20_000)
        .selectExpr("string(id DIV 1000) AS user_id", "id % 1000 * 2 AS id")
        .selectExpr("*", key_expr)
    )

    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: recommend_top_n(users_df, index, plays_df, n=2).collect()
    )

    assert (
        sorted((row.rank, row.score) for row in rows)
        == [(1, 0.5)] * 20 + [(2, 0.25)] * 20
    )
    assert shuffle_bytes < 10 * 20_000
