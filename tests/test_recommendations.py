"""Test the taste model and its downstream queries against a dense NumPy reference and held-out plays."""

import re
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pytest

from playlytics.operators import recommend, taste
from playlytics.operators.messages import decode_messages
from playlytics.operators.ratings import count_user_track_plays
from playlytics.operators.taste import ModelSettings, TasteModel
from playlytics.plans import recommendations as jobs
from playlytics.queries import recommendations as queries
from playlytics.queries import sql_terms as terms
from playlytics.queries.playlists import extend_playlists
from playlytics.queries.serving import stream_recommendation_refresh
from playlytics.sources.batched import AppendTable
from playlytics.sources.snapshot import Snapshot
from playlytics.sources.tables import ParquetTable
from playlytics.sources.topics import FolderTopic
from playlytics.streaming.recommendations import (
    open_live_recommendations,
    start_recommendation_refresh,
)
from playlytics.streaming.runner import Schedule
from tests.builders import make_plays, make_message, table, write_lines
from tests.comparison import open_database


@dataclass
class DenseModel:
    """A trained model and its ratings as plain arrays and dictionaries."""

    model: TasteModel
    users: dict[str, np.ndarray]
    keys: list[str]
    tracks: np.ndarray
    plays: dict[str, dict[str, int]]

    def best(
        self, factors: np.ndarray, played_keys, n: int = 10
    ) -> list[tuple[str, float]]:
        scored = zip(self.keys, (self.tracks * factors).sum(axis=1))
        return sorted(
            ((key, score) for key, score in scored if key not in played_keys),
            key=lambda e: (-e[1], e[0]),
        )[:n]

    def fitted_to(self, plays: dict[str, int]) -> np.ndarray:
        counts = np.array([plays.get(key, 0) for key in self.keys])
        weighted = self.tracks.T * (1 + np.log1p(counts))
        penalty = 0.1 * np.count_nonzero(counts) * np.eye(self.tracks.shape[1])
        return np.linalg.solve(
            weighted @ self.tracks + penalty, weighted @ (counts > 0)
        )


def count_plays_by_user(folder: str, source: str) -> dict[str, dict[str, int]]:
    plays = defaultdict(dict)
    statement = f"""
        SELECT user_id, track_key, count(*) FROM {source} WHERE user_id <> '' AND track_key <> '' GROUP BY ALL"""
    for user, key, count in open_database(folder).sql(statement).fetchall():
        plays[user][key] = count
    return dict(plays)


def group_scored_items(
    rows, group_col: str = "user_id", item_col: str = "track_key", score: str = "score"
) -> dict[str, list]:
    items_by_group = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.rank):
        items_by_group[row[group_col]].append((row[item_col], row[score]))
        assert row.rank == len(items_by_group[row[group_col]])
    return dict(items_by_group)


def extract_scores(entries) -> list[float]:
    return [score for _, score in entries]


@pytest.fixture(scope="module")
def dense(spark, sample) -> DenseModel:
    _, model = jobs.train_temporary_model(Snapshot(spark, sample).history())
    users = {row.user_id: np.array(row.factors) for row in model.users.collect()}
    tracks = dict(sorted(model.tracks.select("track_key", "factors").collect()))
    return DenseModel(
        model,
        users,
        list(tracks),
        np.array(list(tracks.values())),
        count_plays_by_user(sample, "play_history"),
    )


@pytest.fixture(scope="module")
def rows_of(spark, sample):
    """Yield a lookup of query results on the sample snapshot. Each query trains a model, so several run concurrently."""
    model_queries = (
        queries.recommend_tracks,
        queries.recommendation_preview,
        extend_playlists,
        queries.approx_recommend_tracks,
        queries.recommend_for_new_users,
        stream_recommendation_refresh,
        queries.taste_segments,
        queries.evaluate_recommender,
        queries.recommendation_exposure,
        queries.tune_recommender,
    )
    pool = ThreadPoolExecutor(3)
    futures = {
        query: pool.submit(lambda query_fn: query_fn(spark, sample).collect(), query)
        for query in model_queries
    }
    yield lambda query: futures[query].result()
    pool.shutdown(cancel_futures=True)


def test_model_scores_rated_pairs_well_above_unrated_pairs(dense):
    is_rated = np.array(
        [[key in dense.plays[user] for key in dense.keys] for user in dense.users]
    )
    scores = np.array(list(dense.users.values())) @ dense.tracks.T
    assert is_rated.sum(axis=0).min() >= 2 and dense.tracks.shape[1] == 10
    assert scores[is_rated].mean() > 2 * abs(scores[~is_rated].mean())


def test_factors_are_independent_of_partitioning(large_spark, sample, dense):
    user_rows = (
        queries.train_taste_model(large_spark, sample).filter("kind = 'user'").collect()
    )
    assert {row.entity: row.factors for row in user_rows} == {
        user: list(factors) for user, factors in dense.users.items()
    }


def test_stored_recommendations_are_top_unplayed_tracks(rows_of, sample, dense):
    rows = rows_of(queries.recommend_tracks)
    labels = {
        key: tuple(names)
        for key, *names in open_database(sample).sql(f"FROM {terms.LABELS}").fetchall()
    }

    assert group_scored_items(rows) == {
        user: [
            (key, pytest.approx(score, abs=0.000051))
            for key, score in dense.best(factors, dense.plays[user])
        ]
        for user, factors in dense.users.items()
    }
    assert all(
        (row.artist_name, row.track_name) == labels[row.track_key] for row in rows
    )
    (computed_at,) = {row.computed_at for row in rows}
    assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", computed_at)


def test_recovers_synthetic_preferences_and_rerun_overwrites_table(spark, tmp_path):
    held_out = {
        (cluster, user): {user % 10, (user + 1) % 10}
        for cluster in "ab"
        for user in range(20)
    }
    pairs = [
        (f"{cluster}{user}", f"{cluster}||{track}")
        for (cluster, user), unplayed in held_out.items()
        for track in set(range(10)) - unplayed
    ]
    pairs += [("loner", "only||mine"), ("", "a||0"), ("a0", "")]
    archive = write_lines(
        tmp_path / "archive", [[user, "", "", "", "", "", key] for user, key in pairs]
    )
    table = ParquetTable(spark, str(tmp_path / "lists"))

    assert jobs.recommend_tracks(
        spark, archive, table, ModelSettings(rank=2), n=2
    ) == jobs.TrainingReport(320, 40, 20)
    assert {
        row.user_id: {entry.track_key for entry in row.recommendations}
        for row in table.read().collect()
    } == {
        f"{cluster}{user}": {f"{cluster}||{track}" for track in unplayed}
        for (cluster, user), unplayed in held_out.items()
    }
    jobs.recommend_tracks(spark, write_lines(tmp_path / "archive", []), table)
    assert table.read().isEmpty()


def test_preview_shows_favorites_and_top_recommendations(rows_of, dense):
    user = min(dense.users)
    rows = rows_of(queries.recommendation_preview)
    rated = [
        (key, plays) for key, plays in dense.plays[user].items() if key in dense.keys
    ]

    assert {row.user_id for row in rows} == {user}
    assert group_scored_items(rows, "kind", score="plays") == {
        "favorite": sorted(rated, key=lambda entry: (-entry[1], entry[0]))[:5],
        "recommended": [
            (key, None)
            for key, _ in dense.best(dense.users[user], dense.plays[user], 5)
        ],
    }


def test_playlists_are_extended_from_owner_recommendations(rows_of, dense):
    recommendations = {
        user: dense.best(factors, dense.plays[user])
        for user, factors in dense.users.items()
    }
    rows = rows_of(extend_playlists)
    assert any(row.added_key for row in rows)
    for row in rows:
        existing_keys = row.tracks[: row.length_before]
        assert row.added_key == next(
            (
                key
                for key, _ in recommendations.get(row.user_id, [])
                if key not in existing_keys
            ),
            None,
        )


def test_approximate_search_has_high_recall(rows_of, dense):
    approx = group_scored_items(rows_of(queries.approx_recommend_tracks))
    hits = 0
    for user, factors in dense.users.items():
        exact = dict(dense.best(factors, dense.plays[user], len(dense.keys)))
        assert (
            extract_scores(approx[user])
            == pytest.approx([exact[key] for key, _ in approx[user]])
            and len(approx[user]) == 10
        )
        hits += sum(exact[key] >= list(exact.values())[9] for key, _ in approx[user])
    assert hits >= 0.95 * 10 * len(dense.users)


def test_new_user_factors_minimise_loss(rows_of, sample, dense):
    rows = rows_of(queries.recommend_for_new_users)
    live_plays = count_plays_by_user(sample, terms.LIVE_PLAYS)
    new_user_plays = {
        user: plays for user, plays in live_plays.items() if user not in dense.users
    }
    known_track_counts = {
        user: count
        for user, plays in new_user_plays.items()
        if (count := len(plays.keys() & set(dense.keys)))
    }

    assert (
        known_track_counts
        and {row.user_id: row.known_tracks for row in rows} == known_track_counts
    )
    for user, entries in group_scored_items(rows).items():
        expected = dense.best(
            dense.fitted_to(new_user_plays[user]), new_user_plays[user]
        )
        assert extract_scores(entries) == pytest.approx(
            extract_scores(expected), rel=1e-4
        )


def test_stream_refreshes_only_active_users(rows_of, sample, dense):
    rows = rows_of(stream_recommendation_refresh)
    all_plays_sql = f"(FROM play_history UNION ALL BY NAME FROM {terms.MESSAGES})"
    plays = count_plays_by_user(sample, all_plays_sql)
    streamed_plays = count_plays_by_user(sample, terms.MESSAGES)

    assert all(row.refreshed == (row.user_id in streamed_plays) for row in rows)
    recommendations = group_scored_items(rows)
    assert recommendations.keys() == {
        user for user in plays if plays[user].keys() & set(dense.keys)
    }
    for user, entries in recommendations.items():
        factors = (
            dense.fitted_to(plays[user])
            if user in streamed_plays
            else dense.users[user]
        )
        assert extract_scores(entries) == pytest.approx(
            extract_scores(dense.best(factors, plays[user])), rel=1e-4
        )


def test_refresh_restores_state_after_restart_without_reading_table(
    spark, dense, tmp_path, monkeypatch
):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    sink = open_live_recommendations(spark, f"{tmp_path}/lists")
    track_a, track_b, track_c = dense.keys[:3]
    history = make_plays(
        spark, [("new", track_a), ("new", track_a), ("quiet", track_b)]
    )

    def run_batch(*tracks: str) -> int:
        topic.deliver(
            table(
                spark,
                "play_messages",
                [make_message(0, user_id="new", track_key=key) for key in tracks],
            )
        )
        messages = decode_messages(topic.subscribe())
        schedule = Schedule.once(f"{tmp_path}/progress")
        query = start_recommendation_refresh(
            messages, sink, schedule, history, dense.model
        )
        query.awaitTermination()
        return query.lastProgress.numInputRows

    run_batch(track_a, track_b)
    monkeypatch.delattr(AppendTable, "_stored")
    assert run_batch(track_b, track_c) == 2
    monkeypatch.undo()

    (refreshed,) = sink.read().filter("refreshed").collect()
    assert (refreshed.user_id, refreshed.known_tracks) == ("new", 3)
    assert refreshed.factors == pytest.approx(
        dense.fitted_to({track_a: 3, track_b: 2, track_c: 1}), rel=1e-4, abs=1e-7
    )


def test_similar_tracks_are_nearest_by_cosine_similarity(dense):
    unit_vectors = dense.tracks / np.linalg.norm(dense.tracks, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    index_by_key = {key: index for index, key in enumerate(dense.keys)}

    neighbors = group_scored_items(
        taste.find_similar_tracks(dense.model, cell_size=200).collect(),
        "track_key",
        "other_key",
        "similarity",
    )

    assert neighbors.keys() == index_by_key.keys()
    for key, entries in neighbors.items():
        assert extract_scores(entries) == pytest.approx(
            np.sort(cosines[index_by_key[key]])[:-11:-1]
        )
        assert extract_scores(entries) == pytest.approx(
            [cosines[index_by_key[key], index_by_key[other]] for other, _ in entries]
        )


def test_segments_are_compact_and_numbered_by_size(rows_of, dense):
    rows = rows_of(queries.taste_segments)
    vectors = np.array([row.taste for row in rows])
    segments = np.array([row.segment - 1 for row in rows])
    centroids = np.array(
        [vectors[segments == segment].mean(axis=0) for segment in range(8)]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), segments]

    assert sorted(row.user_id for row in rows) == sorted(dense.users)
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert list(np.bincount(segments)) == sorted(np.bincount(segments), reverse=True)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.7 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()


def test_model_beats_popularity_baseline_on_live_plays(rows_of, sample, dense):
    live_plays = count_plays_by_user(sample, terms.LIVE_PLAYS)
    rated_keys = set(dense.keys)
    targets = {
        user: (live_plays.get(user, {}).keys() & rated_keys) - dense.plays[user].keys()
        for user in dense.users
    }
    popular_keys = sorted(
        rated_keys,
        key=lambda key: (-sum(key in plays for plays in dense.plays.values()), key),
    )
    recommenders = {
        "model": lambda user: dict(dense.best(dense.users[user], dense.plays[user])),
        "popular": lambda user: [
            key for key in popular_keys if key not in dense.plays[user]
        ][:10],
    }
    hits = {
        name: sum(len(targets[user] & set(predict(user))) for user in targets)
        for name, predict in recommenders.items()
    }
    user_count = sum(map(bool, targets.values()))
    target_count = sum(map(len, targets.values()))

    assert hits["model"] > hits["popular"]
    assert sorted(rows_of(queries.evaluate_recommender)) == [
        (
            name,
            user_count,
            target_count,
            count,
            count / (10 * user_count),
            count / target_count,
        )
        for name, count in hits.items()
    ]


def test_exposure_aggregates_recommendations_by_listener_count_bucket(rows_of, dense):
    listener_counts = Counter(key for plays in dense.plays.values() for key in plays)
    exposure_counts = Counter(
        key
        for user, factors in dense.users.items()
        for key, _ in dense.best(factors, dense.plays[user])
    )
    rows = rows_of(queries.recommendation_exposure)

    assert sum(row.tracks for row in rows) == len(dense.keys)
    for row in rows:
        bucket = [
            key
            for key in dense.keys
            if row.min_listeners <= listener_counts[key] < 2 * row.min_listeners
        ]
        assert (row.tracks, row.tracks_recommended) == (
            len(bucket),
            len(exposure_counts.keys() & bucket),
        )
        assert row.recommendations == sum(exposure_counts[key] for key in bucket)
        assert row.recommendation_share == row.recommendations / exposure_counts.total()
        assert row.listening_share == sum(listener_counts[key] for key in bucket) / sum(
            listener_counts[key] for key in dense.keys
        )


def test_tuning_selects_model_with_most_hits(rows_of, dense):
    trials = rows_of(queries.tune_recommender)
    best = max(
        trials, key=lambda trial: (trial.hits, -trial.model_rank, trial.regularisation)
    )

    grid = {(trial.model_rank, trial.regularisation) for trial in trials}
    assert grid == {(10, 0.01), (10, 0.1), (20, 0.01), (20, 0.1)}
    assert [trial for trial in trials if trial.chosen] == [best]
    assert best.recall_at_10 == best.hits / best.targets > 5 * 10 / len(dense.keys)


def test_popular_recommendations_continue_past_fully_played_pages(spark, monkeypatch):
    monkeypatch.setattr(recommend, "PLACES_PER_PAGE", 4)
    keys = [f"k{i:02}" for i in range(14)]
    played_by_user = {
        "all": keys,
        "again": keys,
        "heavy": keys[:2] + keys[3:9],
        "nearly": keys[:13],
        "new": ["own"],
    }
    listener_counts = {
        key: sum(key in played for played in played_by_user.values()) for key in keys
    }
    popular_keys = sorted(keys, key=lambda key: -listener_counts[key])

    plays = make_plays(
        spark,
        [(user, key) for user, played in played_by_user.items() for key in played],
    )
    recommendations = group_scored_items(
        recommend.recommend_popular(count_user_track_plays(plays), n=3).collect()
    )

    unplayed = {
        user: [(key, listener_counts[key]) for key in popular_keys if key not in played]
        for user, played in played_by_user.items()
    }
    assert recommendations == {
        user: entries[:3] for user, entries in unplayed.items() if entries
    }
