"""Tests comparing co-listening recommendations with a dense NumPy reference implementation."""

import numpy as np
import pytest

from playlytics.kernels import overlaps
from playlytics.operators import cooccurrence
from playlytics.operators.recommend import colistening_recommendations
from tests.builders import make_df, collect_sorted_tuples
from tests.traffic import measure_shuffle_bytes


def collect_recommendations(spark, interactions: np.ndarray) -> list[tuple]:
    users, tracks = np.nonzero(interactions)
    return collect_sorted_tuples(
        colistening_recommendations(
            make_df(spark, user_id=users, track_key=tracks), n=3, neighbours=4
        )
    )


def compute_expected_recommendations(interactions: np.ndarray) -> list[tuple]:
    shared_listeners = (interactions.T @ interactions.astype(float)).astype(int)
    np.fill_diagonal(shared_listeners, 0)
    neighbour_ranks = np.argsort(np.argsort(-shared_listeners, kind="stable"))
    weights = shared_listeners * ((neighbour_ranks < 4) & (shared_listeners >= 2))
    rows = []
    for user, played_mask in enumerate(interactions):
        contributions = weights * played_mask[:, None]
        scores = contributions.sum(axis=0) * ~played_mask
        for rank, track in enumerate(np.argsort(-scores, kind="stable")[:3], 1):
            if scores[track]:
                rows.append(
                    (
                        user,
                        rank,
                        int(track),
                        int(scores[track]),
                        int(contributions[:, track].argmax()),
                    )
                )
    return sorted(rows, key=repr)


def test_track_pairs_are_not_shuffled(spark, as_if_large):
    interactions = np.random.default_rng(1).random((30, 1500)) < 0.3
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_recommendations(spark, interactions)
    )
    assert rows == compute_expected_recommendations(interactions)
    assert shuffle_bytes < (interactions.sum(axis=1) ** 2).sum()


@pytest.mark.parametrize("max_light", [4, 200], ids=["over 64 heavy", "one heavy"])
def test_recommendations_match_reference_with_heavy_users(
    spark, as_if_large, configure, monkeypatch, max_light
):
    configure({"spark.sql.shuffle.partitions": 6})
    monkeypatch.setattr(cooccurrence, "MAX_LIGHT_ITEMS", max_light)
    monkeypatch.setattr(overlaps, "_PAIRS_AT_ONCE", 16)
    rng = np.random.default_rng(2)
    interactions = rng.random((150, 300)) < 0.02
    interactions[0] = rng.random(300) < 0.9
    assert collect_recommendations(
        spark, interactions
    ) == compute_expected_recommendations(interactions)
