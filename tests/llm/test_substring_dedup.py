"""Test repeated passage removal against a reference that indexes every sliding window."""

import random

import pytest

from playlytics.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    sort_rows_null_safe,
    random_words,
)


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_window, results = {}, []
    for doc_id, text in sorted(tokenized_docs, key=lambda row: row[0] or 0):
        starts = range(len(text) - window + 1 if doc_id is not None else 0)
        duplicate_starts = [
            start
            for start in starts
            if first_doc_by_window.setdefault(
                tuple(text[start : start + window]), doc_id
            )
            < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        deduped_text = b" ".join(
            word
            for position, word in enumerate(text)
            if position not in removed_positions
        ).decode()
        results.append(
            (
                doc_id,
                deduped_text,
                len(text),
                len(removed_positions),
                sorted(removed_positions),
            )
        )
    return results


@pytest.mark.parametrize("window, shard_bytes", [(13, 1 << 20), (4, 20_000)])
def test_removes_all_windows_seen_in_earlier_documents(
    spark, as_if_large, window, shard_bytes
):
    rng = random.Random(window)
    passage = random_words(rng, 200)
    long_text = random_words(rng, 40_000)
    texts = [
        apply_random_edits(rng, passage, rng.randrange(12), passage)[
            rng.randrange(40) :
        ]
        for _ in range(40)
    ]
    texts += [rng.choices("ab", k=rng.randrange(80)) for _ in range(30)]
    texts += [passage] * 30 + [
        ["la"] * 300,
        ["la"] * 90,
        long_text,
        ["start", *long_text[9000:]],
    ]
    rows = [
        (doc_id, rng.choice([" ", "\n\t", "\v"]).join(text))
        for doc_id, text in enumerate(texts, -20)
    ]
    source_words = random_words(rng, 60)
    partial_duplicates = [
        (201, " ".join(source_words[:36] + ["x"] * 24)),
        (201, " ".join(["y"] * 24 + source_words[24:])),
    ]
    rows += [
        (200, " ".join(source_words)),
        (200, " ".join(source_words)),
        *partial_duplicates,
        (None, rows[0][1]),
        (300, None),
        (301, " a\xa0b "),
    ]
    results = remove_repeated_passages(
        make_documents(spark, rows), window, shard_bytes
    ).collect()
    expanded_rows = [
        (*row[:4], [position for span in row.removed for position in range(*span)])
        for row in results
    ]
    assert sort_rows_null_safe(expanded_rows) == sort_rows_null_safe(
        reference_substring_dedup(rows, window)
    )
