"""Tests for benchmark contamination detection against a brute-force n-gram scan."""

import random
import re

import pytest
from pyspark.sql import functions as F

from playlytics.llm.decontamination import find_contamination, remove_spans
from tests.llm.corpora import make_documents, sort_rows_null_safe

ITEMS_SCHEMA = "item_id bigint, text string"


def split(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_contamination_scan(
    text: str | None, items: list[tuple], window: int
) -> tuple:
    words = split(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        size = min(window, len(split(item)))
        ngrams = {
            tuple(split(item)[start : start + size])
            for start in range(len(split(item)) - size + 1)
        }
        for start in range(len(words)):
            if size and tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 150}])
def test_finds_all_matches_regardless_of_shard_and_block_size(spark, sizes):
    rng = random.Random(0)

    def random_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "b", "é", "É", "7"]) + rng.choice(" ,_\n")
            for _ in range(num_words)
        )

    items = [(n, random_text(7)) for n in (2, 10, 10, None)] + [
        (3, "Rare, word"),
        (4, None),
        (5, "?!"),
        (6, "rare word"),
    ]
    rows = [(doc_id, random_text(rng.randrange(60))) for doc_id in range(60)]
    rows += [
        (70, "rare"),
        (71, "word"),
        (72, None),
        (None, "RARE-word"),
        rows[0],
        (1, "x " * 30_000 + "rare word"),
    ]
    result_df = find_contamination(
        make_documents(spark, rows),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        window=4,
        **sizes,
    )
    assert result_df.columns == [*make_documents(spark, []).columns, "contamination"]
    expected = [
        (doc_id, *reference_contamination_scan(text, items, 4)) for doc_id, text in rows
    ]
    assert sort_rows_null_safe(
        (row.doc_id, *row.contamination[:3]) for row in result_df.collect()
    ) == sort_rows_null_safe(expected)


@pytest.mark.parametrize(
    "item, rest",
    [("a b c d", "Öl: ; more «x» ."), (None, "Öl: A b, C d a b c; more «x» b c d.")],
)
def test_removes_merged_spans_from_original_text(spark, item, rest):
    documents = make_documents(
        spark, [(1, "Öl: A b, C d a b c; more «x» b c d."), (2, None)]
    )
    result_df = find_contamination(
        documents, spark.createDataFrame([(1, item)], ITEMS_SCHEMA), window=3
    ).orderBy("doc_id")
    assert result_df.select(
        remove_spans("text", F.col("contamination.spans"))
    ).collect() == [(rest,), (None,)]
