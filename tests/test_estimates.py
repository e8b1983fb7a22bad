"""Tests comparing approximate queries and model predictions with exact results."""

import bisect
import datetime
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playlytics.operators import sketches
from playlytics.operators.lapse import predict_churn_risk
from playlytics.operators.lookalikes import similar_listeners
from playlytics.queries import estimates
from playlytics.queries import sql_terms as terms
from playlytics.queries.audience import predict_lapsed_listeners
from playlytics.queries.live import approx_live_listeners
from tests.builders import history, make_plays, collect_sorted_tuples
from tests.comparison import assert_matches_sql, open_database


def test_small_audience_estimates_are_exact(spark, odd):
    expected_sql = f"""
        SELECT {terms.ARTIST} AS artist, period, count(*) AS plays, count(DISTINCT user_id) AS listeners
        FROM (SELECT *, unnest([played_at[:7], 'all']) AS period FROM {terms.TIMED_PLAYS})
        WHERE user_id IS NOT NULL AND artist <> '' GROUP BY 1, 2"""
    assert_matches_sql(
        estimates.approx_artist_audience(spark, odd), open_database(odd), expected_sql
    )


def test_large_audience_estimates_have_bounded_error_and_sketch_size(spark):
    plays_df = spark.range(200_000).select(
        (F.col("id") % 150_000).cast("string").alias("user_id"),
        F.lit("Moth").alias("artist_name"),
        F.when(F.col("id") < 100_000, "2009-01-31T23:59:59Z")
        .otherwise("2009-02-01T00:00:00Z")
        .alias("played_at"),
    )
    sketches_df = sketches.build_audience_sketches(plays_df)
    listeners = dict(
        sketches.estimate_audiences(sketches_df).select("period", "listeners").collect()
    )

    assert listeners == pytest.approx(
        {"2009-01": 100_000, "2009-02": 100_000, "all": 150_000}, rel=0.04
    )
    assert all(len(row.audience) < 70_000 for row in sketches_df.collect())


def test_small_live_audience_estimates_are_exact(spark, odd):
    expected_sql = f"""
        SELECT strftime(opens, {terms.TIME_FORMAT}) AS window_start, count(*) AS plays,
               count(DISTINCT user_id) AS listeners, count(DISTINCT track_key) AS tracks
        FROM {terms.WINDOWED_MESSAGES} GROUP BY 1"""
    assert_matches_sql(
        approx_live_listeners(spark, odd), open_database(odd), expected_sql
    )


@pytest.mark.parametrize("snapshot", ["sample", "odd"])
def test_quantiles_are_within_rank_error_bounds(spark, request, snapshot):
    snapshot_dir = request.getfixturevalue(snapshot)
    measures = {
        "plays_per_user": ("count(*)", "user_id"),
        "plays_per_track": ("count(*)", "track_key"),
        "listeners_per_track": ("count(DISTINCT user_id)", "track_key"),
    }
    rows = estimates.approx_activity_quantiles(spark, snapshot_dir).collect()

    assert sorted(row[:2] for row in rows) == sorted(
        itertools.product(measures, (25, 50, 75, 90, 99))
    )
    for row in rows:
        sql = "SELECT {} FROM play_history WHERE user_id || track_key IS NOT NULL GROUP BY {} ORDER BY 1"
        values = [
            value
            for (value,) in open_database(snapshot_dir)
            .sql(sql.format(*measures[row.measure]))
            .fetchall()
        ]
        min_rank = bisect.bisect_left(values, row.estimate) + 1
        max_rank = bisect.bisect_right(values, row.estimate)
        tolerance = 0.001 * len(values) + 1
        assert row.population == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(values) * row.percentile / 100
            <= max_rank + tolerance
        )


def assert_hits_are_within_bounds(rows, exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    estimated_counts = {row.track_key: row.estimated_plays for row in rows}
    assert {row.total_plays for row in rows} == {total}
    assert {
        key for key, plays in exact_counts.items() if plays >= 0.001 * total
    } <= estimated_counts.keys()
    assert all(
        exact_counts[key] >= 0.0006 * total
        and abs(estimated_counts[key] - exact_counts[key]) <= 0.0002 * total
        for key in estimated_counts
    )


def test_finds_heavy_hitters_in_raw_log(spark, sample):
    exact_counts = open_database(sample).sql(
        f"SELECT {terms.TRACK_KEY}, count(*) FROM {terms.RAW_PLAYS} GROUP BY 1"
    )
    assert_hits_are_within_bounds(
        estimates.approx_heavy_tracks(spark, sample).collect(),
        dict(exact_counts.fetchall()),
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, as_if_large
):
    row_id = F.col("id")
    key = F.when(row_id % 5 == 0, -F.floor(F.sqrt(row_id % 50_000))).otherwise(row_id)
    plays_df = spark.range(300_000, numPartitions=4).select(
        key.cast("string").alias("track_key")
    )
    exact_counts = Counter(plays_df.toArrow()["track_key"].to_pylist())
    assert_hits_are_within_bounds(
        sketches.find_heavy_hitter_tracks(plays_df).collect(), exact_counts
    )


def find_similar_pairs(tracks: dict[str, set]) -> set[tuple]:
    eligible_users = sorted(user for user in tracks if len(tracks[user]) >= 20)
    scored_pairs = (
        (
            a,
            b,
            len(tracks[a] & tracks[b]),
            len(tracks[a] & tracks[b]) / len(tracks[a] | tracks[b]),
        )
        for a, b in itertools.combinations(eligible_users, 2)
    )
    return {pair for pair in scored_pairs if pair[-1] >= 0.5}


def test_finds_synthetic_similar_listeners_with_exact_scores(spark, as_if_large):
    rng = random.Random(8)
    keys = [f"k{i}" for i in range(500)]
    tracks = {f"u{i}": set(rng.sample(keys, 30)) for i in range(30)}
    tracks |= {
        f"near{user}": set(sorted(tracks[user])[6:]) | {user}
        for user in list(tracks)[:10]
    }
    tracks |= {f"copy{i}": tracks["u0"] for i in range(15)}
    tracks |= {"few": set(keys[:19]), "few too": set(keys[:19])}
    pairs = [(user, key) for user in tracks for key in tracks[user]] + [
        (None, "k1"),
        ("u1", None),
    ]

    assert collect_sorted_tuples(
        similar_listeners(make_plays(spark, pairs * 2))
    ) == sorted(find_similar_pairs(tracks), key=repr)


def test_similar_listeners_has_high_recall_on_sample_data(spark, sample):
    sql = "SELECT user_id, list(track_key) FROM play_history WHERE user_id || track_key IS NOT NULL GROUP BY 1"
    expected = find_similar_pairs(
        {user: set(keys) for user, keys in open_database(sample).sql(sql).fetchall()}
    )
    actual = set(
        collect_sorted_tuples(estimates.approx_similar_listeners(spark, sample))
    )
    assert actual <= expected and len(expected - actual) <= max(1, len(expected) // 20)


def test_churn_risk_ranks_churned_users_above_active_users(spark, sample):
    active_users = {
        user
        for (user,) in open_database(sample)
        .sql(f"SELECT user_id FROM {terms.LIVE_PLAYS}")
        .fetchall()
    }
    risks = dict(
        predict_lapsed_listeners(spark, sample).select("user_id", "risk").collect()
    )
    pairs = list(
        itertools.product(risks.keys() - active_users, risks.keys() & active_users)
    )

    assert all(0 <= risk <= 1 for risk in risks.values())
    assert (
        sum(risks[churned] > risks[active] for churned, active in pairs) / len(pairs)
        >= 0.7
    )


def test_churn_risk_uses_only_plays_before_cutoff(spark):
    timestamps = [
        "2009-04-28T23:59:59Z",
        "2009-04-28T23:59:59Z",
        "2009-05-01T00:00:00Z",
        "never",
    ]
    plays = [{"user_id": "u1", "played_at": ts} for ts in timestamps] + [
        {"user_id": "new", "played_at": timestamps[2]}
    ]
    assert collect_sorted_tuples(
        predict_churn_risk(history(spark, plays), datetime.date(2009, 5, 1))
    ) == [("u1", 2, 3, 0.5)]
