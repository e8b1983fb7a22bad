"""Test near-duplicate document detection against brute-force pairwise edit distance."""

import random
from itertools import combinations

from playlytics.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    near_duplicates,
)
from tests.llm.corpora import (
    make_documents,
    edit_distance,
    apply_random_edits,
    sort_rows_null_safe,
    random_words,
)


def brute_force_clusters(texts: list[list[str]]) -> list[int]:
    shingles = [
        [hash(tuple(text[start : start + 5])) for start in range(len(text) - 4)]
        for text in texts
    ]
    cluster_ids = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingles), 2):
        min_id, max_id = sorted([cluster_ids[i], cluster_ids[j]])
        if (
            min_id != max_id
            and set(a) & set(b)
            and 5 * edit_distance(a, b) <= max(len(a), len(b))
        ):
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def test_clusters_match_brute_force(spark, as_if_large):
    rng = random.Random(0)
    base_words, chained_words, boundary_words, shared_prefix = [
        random_words(rng, count) for count in (70, 100, 54, 40)
    ]
    texts = [
        apply_random_edits(rng, base_words, rng.randrange(6), ["new", "other"])
        for _ in range(50)
    ]
    texts += [
        chained_words := apply_random_edits(rng, chained_words, 2, ["drift"])
        for _ in range(12)
    ]
    texts += [shared_prefix + random_words(rng, 25) for _ in range(15)]
    texts += [
        boundary_words,
        boundary_words[:44],
        boundary_words[11:],
        boundary_words[27:] + boundary_words[:27],
    ]
    texts += [["la"] * 60, ["la"] * 66, ["la"] * 30]
    rng.shuffle(texts)
    input_df = make_documents(spark, enumerate(map(" ".join, texts)))
    results = sorted(
        near_duplicates(input_df, NearDedupSettings(block_bytes=16_000)).collect()
    )
    cluster_ids = brute_force_clusters(texts)
    assert results == [
        (doc_id, cluster_id, cluster_ids.count(cluster_id), doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]
    assert 20 < len(set(cluster_ids)) < 60


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    rng = random.Random(1)
    long_text = random_words(rng, 60_000)
    edited_text = " ".join(apply_random_edits(rng, long_text, 300, ["new"]))
    expected_rows = [
        (1, None),
        (4, "Two words"),
        (6, "again"),
        (7, edited_text),
        (None, "no id"),
        (9, "this"),
        (9, "that"),
    ]
    duplicate_rows = [
        (2, ""),
        (3, " \n"),
        (5, "two  WORDS"),
        (None, "Two words"),
        (6, "again"),
        (8, " ".join(long_text)),
    ]
    result_df = drop_near_duplicates(
        make_documents(spark, duplicate_rows + expected_rows)
    )
    assert result_df.columns == make_documents(spark, []).columns
    assert sort_rows_null_safe(result_df.collect()) == sort_rows_null_safe(
        make_documents(spark, expected_rows).collect()
    )
