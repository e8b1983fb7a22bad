"""Test near-duplicate line removal against a brute-force pairwise comparison."""

import random

import pytest

from playlytics.llm import line_dedup
from playlytics.llm.kernels.segments import telling_cuts
from playlytics.llm.line_dedup import dedup_lines
from tests.llm.corpora import (
    make_documents,
    edit_distance,
    apply_random_edits,
    sort_rows_null_safe,
    random_prose,
)


def brute_force_line_dedup(texts: list[str], edits: int, min_chars: int) -> list[str]:
    def is_near_duplicate(line: str, earlier: str) -> bool:
        max_distance = min(len(line), len(earlier), min_chars) * edits // min_chars
        return line == earlier or (
            abs(len(line) - len(earlier)) <= max_distance
            and edit_distance(line, earlier) <= max_distance
        )

    seen, results = set(), []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            if not line.strip() or not any(
                is_near_duplicate(line, earlier) for earlier in seen
            ):
                retained_lines.append(line)
            seen.add(line)
        results.append("\n".join(retained_lines))
    return results


@pytest.mark.parametrize("edits, min_chars, block_lines", [(3, 20, 512), (2, 6, 4)])
def test_dedup_lines_matches_brute_force(
    spark, as_if_large, edits, min_chars, block_lines
):
    rng = random.Random(edits)
    base_lines = [
        "".join(rng.choices("abé🎵", k=size)) for size in (5, 7, 19, 21, 22, 30, 41)
    ] + ["a" * 24, ""]
    lines = [
        "".join(
            apply_random_edits(rng, rng.choice(base_lines), rng.randrange(7), "abé🎵")
        )
        for _ in range(300)
    ]
    lines += [
        f"Posted by {''.join(rng.choices('abc', k=8))} in the forum" for _ in range(100)
    ]
    rng.shuffle(lines)
    texts = [
        "\n".join([*lines[start : start + 5], "the same footer"])
        for start in range(0, len(lines), 5)
    ]
    result_df = dedup_lines(
        make_documents(spark, enumerate(texts)),
        edits,
        min_chars,
        block_lines=block_lines,
    )
    assert [
        row.deduped.text for row in sorted(result_df.collect())
    ] == brute_force_line_dedup(texts, edits, min_chars)


def test_short_lines_are_allowed_fewer_edits(spark):
    expected_removed = {
        "Page 12 of 340": False,
        "Page 13 of 340": True,
        "Page 45 of 341": False,
        "All rights reserved": False,
        "All rights reserved.": True,
        "Table 1": False,
        "Table 2": True,
        "Fable 3": False,
        "cat": False,
        "car": False,
    }
    results = sorted(
        dedup_lines(make_documents(spark, enumerate(expected_removed))).collect()
    )
    assert {row.text: bool(row.deduped.removed) for row in results} == expected_removed


def test_resegmenting_short_templated_lines_misses_no_near_duplicates(spark):
    rng, digits = random.Random(0), "0123456789"
    lines = [
        f"Ticket no {''.join(rng.choices(digits, k=rng.choice([6, 9])))}"
        for _ in range(120)
    ]
    lines += [
        "".join(apply_random_edits(rng, line, rng.randint(1, 3), digits))
        for line in lines[:60]
    ]
    result_df = dedup_lines(make_documents(spark, enumerate(lines)), block_lines=4)
    assert [
        row.deduped.text for row in sorted(result_df.collect())
    ] == brute_force_line_dedup(lines, 3, 20)


def test_resegmenting_templated_lines_reduces_comparisons_without_missing_duplicates(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(0)
    alphabet = "0123456é🎵"
    original_compare = line_dedup._near_echoes
    pair_counts = []
    lines = [
        f"Order {''.join(rng.choices(alphabet, k=10))} has been sent to you, thank you"
        for _ in range(2500)
    ]
    lines += [
        "".join(apply_random_edits(rng, line, rng.randint(1, 5), alphabet))
        for line in lines[:500]
    ]
    rng.shuffle(lines)

    def compare_spy(members_df, *args):
        pair_counts.append(members_df.groupBy().sum("size").first()[0])
        return original_compare(members_df, *args)

    def get_duplicate_doc_ids(block_lines: int) -> set[int]:
        result_df = dedup_lines(
            make_documents(spark, enumerate(lines)), block_lines=block_lines
        )
        return {row.doc_id for row in result_df.collect() if row.deduped.removed}

    monkeypatch.setattr(line_dedup, "_near_echoes", compare_spy)
    single_block_ids = get_duplicate_doc_ids(len(lines))
    resegmented_ids = get_duplicate_doc_ids(4)
    assert resegmented_ids == single_block_ids and 300 < len(resegmented_ids) < 1000
    assert pair_counts[1] < pair_counts[0] / 5


def test_segment_boundaries_split_varying_positions_evenly():
    rng = random.Random(0)
    lines = [
        f"id={''.join(rng.choices('0123456789', k=10))} and always the same"
        for _ in range(200)
    ]
    assert telling_cuts(3, 33, lines) == [0, 5, 8, 11, 33]
    assert (
        telling_cuts(
            3, 24, [f"only one place differs {letter}" for letter in "abcdefgh"]
        )
        is None
    )
    assert telling_cuts(3, 33, lines[:1]) is None and telling_cuts(3, 33, []) is None


def test_handles_null_empty_duplicate_and_long_rows(spark):
    long_line = random_prose(random.Random(0), 10_000)
    edited_line = f"x{long_line[:300_000]}y{long_line[300_001:-1]}"
    rows = [
        (None, "a\nlast"),
        (1, "a\n\n \na\nb"),
        (2, None),
        (3, ""),
        (4, "c\nb"),
        (4, "c\nb"),
    ]
    input_df = make_documents(
        spark, [*rows, (5, long_line), (6, f"{edited_line}\nend")]
    )
    result_df = dedup_lines(input_df)
    assert result_df.columns == [*input_df.columns, "deduped"]
    assert sort_rows_null_safe(
        result_df.select("doc_id", "deduped.*").collect()
    ) == sort_rows_null_safe(
        [
            *[
                (None, "last", 2, [0]),
                (1, "a\n\n \nb", 5, [3]),
                (2, None, 0, []),
                (3, "", 0, []),
            ],
            *[
                (4, "c", 2, [1]),
                (4, "c", 2, [1]),
                (5, long_line, 1, []),
                (6, "end", 2, [0]),
            ],
        ]
    )


def test_segments_must_not_be_empty(spark):
    with pytest.raises(ValueError, match="min_chars"):
        dedup_lines(make_documents(spark, []), edits=3, min_chars=3)
