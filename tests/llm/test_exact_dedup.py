"""Tests for exact deduplication against hand-computed results."""

import hashlib

import pytest
from pyspark.sql import functions as F

from playlytics.llm import exact_dedup
from tests.llm.corpora import make_documents, sort_rows_null_safe

LONG_TEXT = "long " * 400_000


@pytest.mark.parametrize("all_collide", [False, True])
def test_deduplicates_by_exact_bytes_and_keeps_lowest_id(
    spark, as_if_large, assert_native, monkeypatch, all_collide
):
    if all_collide:
        monkeypatch.setattr(exact_dedup, "content_hash", lambda text: F.lit(b"same"))
    hot_key_rows = [(doc_id, "hot") for doc_id in range(100, 160)]
    rows = [
        (3, "a"),
        (1, "a"),
        (None, "a"),
        (2, "A"),
        (5, None),
        (4, ""),
        (6, "b"),
        (6, "b"),
    ]
    rows += [(7, LONG_TEXT), (8, LONG_TEXT + "!")]
    actual = assert_native(
        exact_dedup.exact_duplicates(make_documents(spark, rows + hot_key_rows))
    ).collect()
    assert sort_rows_null_safe(row[:4] for row in actual) == sort_rows_null_safe(
        [
            *[(1, 1, 3, True), (3, 1, 3, False), (None, 1, 3, False), (2, 2, 1, True)],
            *[
                (4, 4, 2, True),
                (5, 4, 2, False),
                (6, 6, 2, True),
                (6, 6, 2, False),
                (7, 7, 1, True),
                (8, 8, 1, True),
            ],
            *[(doc_id, 100, 60, doc_id == 100) for doc_id, _ in hot_key_rows],
        ]
    )


def test_supports_custom_content_and_rank_expressions(spark):
    documents = make_documents(spark, [(1, "ab"), (3, " a b"), (2, "a  b")])
    actual = exact_dedup.exact_duplicates(
        documents, F.translate("text", " ", ""), rank=-F.length("text")
    ).collect()
    assert {(row.keep_id, row.text_sha256) for row in actual} == {
        (2, hashlib.sha256(b"ab").hexdigest())
    }
