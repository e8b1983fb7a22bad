"""Test co-occurrence, vector search and community detection against brute-force references."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from playlytics.operators import cooccurrence, search
from playlytics.operators.communities import find_communities
from playlytics.operators.search import VectorIndex
from playlytics.queries import sql_terms as terms
from playlytics.queries.similarity import artist_communities
from tests.builders import make_df, collect_sorted_tuples
from tests.comparison import open_database


@pytest.fixture(params=[0, 8], ids=["all heavy", "three heavy"])
def groups(request, monkeypatch) -> dict[str, list[str]]:
    """Return three large groups containing most or all items, plus many small groups."""
    monkeypatch.setattr(cooccurrence, "MAX_LIGHT_ITEMS", request.param)
    rng = random.Random(5)
    items = [f"i{i:02}" for i in range(40)]
    return {
        f"g{i}": rng.sample(items, size)
        for i, size in enumerate([40, 35, 30, 1] + [5] * 25)
    }


def make_membership_df(spark, groups):
    names, items = zip(
        *[(name, item) for name, members in groups.items() for item in members]
    )
    return make_df(spark, group=names, item=items)


def count_cooccurrences(groups) -> Counter:
    return Counter(
        pair
        for members in groups.values()
        for pair in itertools.permutations(members, 2)
    )


@pytest.mark.parametrize("min_overlap", [1, 3])
def test_overlapping_pairs_are_complete(spark, groups, min_overlap):
    expected = [
        (a, b, overlap)
        for (a, b), overlap in count_cooccurrences(groups).items()
        if a < b and overlap >= min_overlap
    ]
    actual_df = cooccurrence.overlapping_pairs(
        make_membership_df(spark, groups), min_overlap
    )
    assert collect_sorted_tuples(actual_df, "item", "other", "overlap") == sorted(
        expected, key=repr
    )


def test_closest_items_are_top_n_by_cosine_similarity(spark, groups):
    sizes = Counter(itertools.chain(*groups.values()))
    neighbors = defaultdict(list)
    for (item, other), overlap in count_cooccurrences(groups).items():
        if overlap >= 2:
            neighbors[item].append(
                (-round(overlap / math.sqrt(sizes[item] * sizes[other]), 9), other)
            )
    top_neighbors = {item: sorted(scored)[:3] for item, scored in neighbors.items()}
    expected = [
        (item, rank, other)
        for item in top_neighbors
        for rank, (_, other) in enumerate(top_neighbors[item], 1)
    ]
    actual_df = cooccurrence.closest_items(
        make_membership_df(spark, groups), 3, 2, by_cosine=True
    )
    assert collect_sorted_tuples(actual_df, "item", "rank", "other") == sorted(
        expected, key=repr
    )


def test_groups_containing_all_items_do_not_cause_pair_explosion(spark):
    membership_df = spark.range(100_000).selectExpr(
        "explode(array(-1, -2, -3, id DIV 2)) AS group", "id AS item"
    )
    actual_df = cooccurrence.closest_items(membership_df, 2, 2)
    assert actual_df.count() == 200_000
    assert collect_sorted_tuples(
        actual_df.filter("item = 5001"), "rank", "other", "overlap"
    ) == [(1, 5000, 4), (2, 0, 3)]


@pytest.mark.parametrize("arrange", [VectorIndex.by_length, VectorIndex.by_direction])
def test_index_search_matches_brute_force(spark, monkeypatch, arrange):
    monkeypatch.setattr(search, "_QUERIES_PER_SHARD", 8)
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(150, 4)) * rng.exponential(size=(150, 1))
    if arrange == VectorIndex.by_direction:
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    # Use duplicate and zero vectors to force tied scores.
    vectors[10:20], vectors[20:22] = vectors[9], 0
    items = {f"i{i:03}": vector for i, vector in enumerate(vectors)}
    queries = {
        f"q{i}": vector
        for i, vector in enumerate([*rng.normal(size=(30, 4)), *vectors[19:21]])
    }
    excluded = {("q0", item) for item in list(items)[2:]} | {
        ("q1", item) for item in items
    }
    excluded |= {
        (query, item) for query in queries for item in items if rng.random() < 0.2
    }

    index = arrange(make_df(spark, item=items, vector=items.values()), cell_size=16)
    excluded_df = make_df(
        spark,
        query=[query for query, _ in excluded],
        item=[item for _, item in excluded],
    )
    actual_df = index.best_matches(
        make_df(spark, query=queries, vector=queries.values()), 5, excluded_df
    )

    def get_top_items(query: str) -> list[str]:
        candidates = [item for item in items if (query, item) not in excluded]
        return sorted(
            candidates, key=lambda item: (-(queries[query] * items[item]).sum(), item)
        )[:5]

    expected = [
        (query, rank, item)
        for query in queries
        for rank, item in enumerate(get_top_items(query), 1)
    ]
    assert collect_sorted_tuples(actual_df, "query", "rank", "item") == sorted(
        expected, key=repr
    )


def test_fraction_of_pairs_scored_decreases_with_index_size(spark, monkeypatch):
    original_search = VectorIndex._search
    pair_counts = []

    def search_and_count_pairs(index, probes, *args):
        pair_counts.append(probes.select("cell").join(index._items, "cell").count())
        return original_search(index, probes, *args)

    def measure_scored_fraction(size: int) -> float:
        vectors = np.random.default_rng(7).normal(size=(size, 4))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        items = make_df(spark, item=map(str, range(size)), vector=vectors)
        pair_counts.clear()
        VectorIndex.by_direction(items).best_matches(items.toDF("query", "vector"), 10)
        return sum(pair_counts) / size**2

    monkeypatch.setattr(VectorIndex, "_search", search_and_count_pairs)
    assert 0 < measure_scored_fraction(10_000) < measure_scored_fraction(1_000) / 2


def test_detects_planted_communities(spark, as_if_large):
    edges = [
        (f"{community}{a}", f"{community}{b}", 5)
        for community in "abc"
        for a, b in itertools.combinations(range(4), 2)
    ]
    sources, targets, weights = zip(
        *edges, ("a0", "b0", 1), ("c0", "b1", 1), ("x", "y", 1), ("z", "z", 9)
    )
    actual_df = find_communities(
        make_df(spark, source=sources, target=targets, weight=weights)
    )
    expected = [
        (f"{community}{i}", f"{community}0") for community in "abc" for i in range(4)
    ] + [("x", "x"), ("y", "x")]
    assert collect_sorted_tuples(actual_df, "node", "community") == expected


def test_artist_communities_are_connected_with_high_modularity_and_negligible_merge_gain(
    spark, sample
):
    transitions = (
        open_database(sample)
        .sql(f"FROM {terms.moves(f"nullif({terms.ARTIST}, '')")}")
        .fetchall()
    )
    rows = artist_communities(spark, sample).collect()
    community_by_artist = {row.artist: row.community for row in rows}

    degrees = Counter()
    volumes = Counter()
    pair_weights = Counter()
    internal_neighbors = defaultdict(set)
    for source, target, weight in transitions:
        for node, neighbor in ((source, target), (target, source)):
            degrees[node] += weight
            volumes[community_by_artist[node]] += weight
            pair_weights[
                community_by_artist[node], community_by_artist[neighbor]
            ] += weight
            if community_by_artist[node] == community_by_artist[neighbor]:
                internal_neighbors[node].add(neighbor)

    def compute_modularity_term(a: str, b: str) -> float:
        return (
            pair_weights[a, b] / volumes.total()
            - volumes[a] * volumes[b] / volumes.total() ** 2
        )

    assert {row.artist: row.moves for row in rows} == degrees
    assert (
        sum(compute_modularity_term(community, community) for community in volumes)
        >= 0.3
    )
    assert all(
        2 * compute_modularity_term(a, b) <= 0.001
        for a, b in itertools.combinations(volumes, 2)
    )
    for community in volumes:
        visited, frontier = set(), {community}
        while frontier:
            visited |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in internal_neighbors[node]
            } - visited
        assert visited == {
            artist
            for artist in community_by_artist
            if community_by_artist[artist] == community
        } and community == min(visited)
