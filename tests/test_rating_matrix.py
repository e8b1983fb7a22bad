"""Test the shuffle size of building the rating matrix."""

from playlytics.operators.ratings import build_rating_matrix
from tests.traffic import measure_shuffle_bytes


def test_long_track_keys_are_not_shuffled_in_full_per_user(spark, as_if_large):
    # Keys are 512 pseudorandom characters, so they only compress when duplicates are adjacent.
    key_expr = "array_join(transform(sequence(1, 4), part -> sha2(concat(part, ':', id % 300), 512)), '')"
    pairs = spark.range(18_000, numPartitions=1)
    play_counts = pairs.selectExpr(
        "string(id DIV 300) AS user_id", f"{key_expr} AS track_key", "1 AS plays"
    )

    matrix, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: build_rating_matrix(play_counts)
    )

    assert (matrix.pair_count, matrix.track_count, matrix.users.count()) == (
        18_000,
        300,
        60,
    )
    assert shuffle_bytes < 18_000 * 512 / 3
