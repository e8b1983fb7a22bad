"""Small test corpora and naive reference implementations. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "content",
    "count",
    "document",
    "hash",
    "kept",
    "label",
    "node",
    "one_stays",
    "rest",
    "score",
    "shard",
)

_SYLLABLES = ("ba", "che", "di", "fo", "gu", "la", "mé", "no", "ra", "si", "tu", "vö")


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMNS`` that ``df`` does not already have."""
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words of one to four syllables."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_prose(rng: random.Random, num_sentences: int) -> str:
    """Generate random sentences on a single line."""
    return " ".join(
        " ".join(random_words(rng, rng.randint(5, 14))).capitalize() + "."
        for _ in range(num_sentences)
    )


def apply_random_edits(
    rng: random.Random, symbols: Sequence, num_edits: int, alphabet: Sequence
) -> list:
    """Return a copy of ``symbols`` with random insertions, deletions and substitutions."""
    result = list(symbols)
    for _ in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(
            len(result) + 1
        ), rng.choice([(0, 1), (1, 0), (1, 1)])
        result[position : position + num_deleted] = rng.choices(
            alphabet, k=num_inserted
        )
    return result


def edit_distance(source: Sequence, target: Sequence) -> int:
    """Compute the Levenshtein distance by evaluating the full dynamic programming table."""
    previous_row = list(range(len(target) + 1))
    for i, source_symbol in enumerate(source, 1):
        current_row = [i]
        for j, target_symbol in enumerate(target):
            current_row.append(
                min(
                    previous_row[j + 1] + 1,
                    current_row[-1] + 1,
                    previous_row[j] + (source_symbol != target_symbol),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def sort_rows_null_safe(rows: Iterable) -> list[tuple]:
    """Return rows as tuples, sorted by ``repr`` so that nulls can be ordered."""
    return sorted(map(tuple, rows), key=repr)
