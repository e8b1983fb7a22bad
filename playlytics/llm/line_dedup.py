"""Line-level deduplication: remove exact and near duplicates of earlier lines in the corpus.

If two lines are within edit distance ``n`` and the shorter is split into ``n + 1`` segments, the other
contains one of those segments at a nearby offset. Lines are therefore only compared when a segment of
one matches a substring of the other. This holds for any split points, so templated lines, which share
evenly sized segments and form large buckets, are split again at the positions where they differ.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.llm.common import (
    doc_id_sort_key,
    let,
    readable,
    unused_column_name,
    stage,
    stage_with_count,
    stage_lookup,
    stage_with_aggregates,
)
from playlytics.llm.kernels.segments import (
    PROBE,
    SEGMENT,
    find_near_duplicate_lines,
    edit_budget,
    probes_by_budget,
    probes,
    segment_sightings,
    telling_cuts,
)
from playlytics.llm.sightings import find_repeat_occurrences
from playlytics.operators.frames import broadcast_if_small, union_all, total
from playlytics.operators.skew import salted_join
from playlytics.workspace import release

# Up to this many blocks, comparing a bucket's blocks pairwise is cheaper than splitting the bucket.
_CROWDED_BLOCKS = 8

# Approximate number of lines sampled per bucket to choose split points. Affects bucketing only, never recall.
_LINES_PER_CHOICE = 256


def dedup_lines(
    documents: DataFrame,
    edits: int = 3,
    min_chars: int = 20,
    into: str = "deduped",
    block_lines: int = 512,
    passes: int = 2,
) -> DataFrame:
    """Add a struct column ``into`` with the deduplicated ``text``, ``n_lines`` and 0-based ``removed`` line numbers.

    Lines are split on line feeds and ordered by ``doc_id``, then by position. A line is removed if any
    earlier line, kept or not, is within ``edits`` insertions, deletions and substitutions of it.
    That many edits can change the meaning of a short line, so if the shorter line has fewer than
    ``min_chars`` characters, the edit budget is scaled proportionally and rounded down. The defaults
    allow two edits from 14 characters, one from 7 and none below that. Blank lines are always kept.

    Exact duplicates are collapsed before any comparison, and lines that share a key are compared in
    blocks of about ``block_lines``, regardless of bucket size. Buckets with many blocks are first split
    using new segments. Keys are shuffled in ``passes`` passes, dividing shuffle disk usage by that factor.

    A null text stays null and has no lines. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text are treated as one document and get the same result.
    All other columns are unchanged.
    """
    if min_chars <= edits:
        raise ValueError("min_chars must exceed edits, so that no segment is empty")
    lines = documents.select(
        _document().alias("document"), _split_text_lines().alias("lines")
    )
    lines = lines.select("document", F.posexplode("lines").alias("number", "text"))
    lines = lines.filter(F.col("text").rlike(r"\S")).withColumn(
        "hash", F.xxhash64("text")
    )
    hash_counts, stats = stage_with_aggregates(
        lines.groupBy("hash").count(), lines=total("count")
    )
    extract_keys = partial(segment_sightings, edits, min_chars)
    estimated_count = stats["lines"] * len(probes(edits))
    key_matches = find_repeat_occurrences(
        lines.select("hash", "text"), extract_keys, estimated_count, passes
    )
    members, has_oversized = _build_candidate_buckets(
        _to_bucket_entries(union_all(*key_matches)), block_lines
    )

    # Hashes can collide, so they only select candidates. From here on, lines are identified by their text.
    candidate_hashes = (
        hash_counts.filter(F.col("count") > 1)
        .select("hash")
        .union(members.select("hash"))
        .distinct()
    )
    occurrences = lines.select(
        F.struct("document", "number").alias("place"), "hash", "text"
    )
    candidates = stage(salted_join(occurrences, stage_lookup(candidate_hashes), "hash"))
    firsts = stage(
        candidates.groupBy("hash", "text").agg(F.min("place").alias("place"))
    )
    rebucketed = (
        _split_oversized_buckets(members, firsts, edits, min_chars, block_lines)
        if has_oversized
        else members
    )
    near_duplicates = _near_echoes(rebucketed, firsts, edits, min_chars, block_lines)
    retained = firsts.select("place").join(near_duplicates, "place", "left_anti")
    removed_by_doc = (
        candidates.select("place")
        .join(retained, "place", "left_anti")
        .groupBy("place.document")
    )
    removals, stats = stage_with_aggregates(
        removed_by_doc.agg(
            F.sort_array(F.collect_set("place.number")).alias("numbers")
        ),
        lines=total(F.size("numbers")),
    )
    release(hash_counts, *key_matches, members, candidates, firsts)

    key_col = unused_column_name(documents, f"{into}_document")
    numbers_col = unused_column_name(documents, f"{into}_numbers")
    lookup = broadcast_if_small(removals.toDF(key_col, numbers_col), stats["lines"])
    joined = documents.join(lookup, _document() == F.col(key_col), "left")
    return joined.withColumn(
        into, F.explode(F.array(_remove_lines(F.col(numbers_col))))
    ).drop(key_col, numbers_col)


def _document() -> Column:
    return F.struct(doc_id_sort_key().alias("id"), F.xxhash64("text").alias("digest"))


def _split_text_lines() -> Column:
    return F.split(readable(), "\n")


def _to_bucket_entries(key_matches: DataFrame) -> DataFrame:
    """Explode each matched pair into one row per line, with its ``key``, ``hash`` and ``role``."""
    earlier = F.struct(
        F.col("earlier_owner").alias("owner"), F.col("earlier_detail").alias("detail")
    )
    entries = key_matches.select(
        "key",
        F.inline(F.array(F.struct("owner", "detail"), earlier)).alias("hash", "role"),
    )
    return entries.withColumn("parent_size", F.lit(None).cast("bigint"))


def _build_candidate_buckets(
    entries: DataFrame, block_lines: int
) -> tuple[DataFrame, bool]:
    """Return the entries whose ``key`` is shared and is a segment of some line, and whether any is ``crowded``.

    Each entry carries the ``size`` of its bucket. A bucket with more than half the lines of its parent
    bucket is never flagged as ``crowded`` (oversized), which guarantees that splitting terminates.
    """
    entries = stage(
        entries.groupBy("key", "hash").agg(
            *[F.min(name).alias(name) for name in ("role", "parent_size")]
        )
    )
    size = F.count("*")
    has_halved = F.coalesce(2 * size <= F.min("parent_size"), F.lit(True))
    buckets = entries.groupBy("key").agg(
        size.alias("size"),
        ((size > _CROWDED_BLOCKS * block_lines) & has_halved).alias("crowded"),
        ((size > 1) & (F.min("role") == SEGMENT)).alias("shared"),
    )
    buckets = stage_lookup(buckets.filter("shared").drop("shared"))
    members, stats = stage_with_aggregates(
        salted_join(entries.drop("parent_size"), buckets, "key"),
        crowded=F.count_if("crowded"),
    )
    release(entries)
    return members, stats["crowded"] > 0


def _split_oversized_buckets(
    members: DataFrame, firsts: DataFrame, edits: int, min_chars: int, block_lines: int
) -> DataFrame:
    """Recursively split oversized buckets so that every near-duplicate pair still shares a bucket."""
    lines = members.filter("crowded").join(firsts.drop("place"), "hash")
    split_points, bucket_count = stage_with_count(
        _choose_split_points(lines, edits, min_chars)
    )
    if not bucket_count:
        return members
    split_points = broadcast_if_small(split_points, bucket_count)
    rebucketed, has_oversized = _build_candidate_buckets(
        _rekey_by_split_points(salted_join(lines, split_points, "key"), edits),
        block_lines,
    )
    unsplit = salted_join(members, split_points, "key", "left_anti")
    return union_all(
        unsplit,
        (
            _split_oversized_buckets(rebucketed, firsts, edits, min_chars, block_lines)
            if has_oversized
            else rebucketed
        ),
    )


def _choose_split_points(lines: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """Return split points (``cuts``) for each bucket that splitting would shrink.

    Barring key collisions, all lines indexed by a bucket's segment have the same length.
    """

    def choose_for_batch(lengths: pa.Array, samples: pa.Array) -> pa.Array:
        budgets = edit_budget(edits, min_chars, np.asarray(lengths)).tolist()
        points_per_bucket = map(
            telling_cuts,
            budgets,
            lengths.to_pylist(),
            (sample.as_py() for sample in samples),
        )
        return pa.array(points_per_bucket, pa.list_(pa.int32()))

    is_sampled = F.pmod("hash", F.ceil(F.col("size") / _LINES_PER_CHOICE)) == 0
    length = F.when(F.col("role") == SEGMENT, F.length("text"))
    buckets = (
        lines.select(
            "key",
            length.alias("length"),
            F.when(is_sampled, F.col("text")).alias("text"),
        )
        .groupBy("key")
        .agg(
            F.min("length").alias("length"),
            F.max("length").alias("longest"),
            F.collect_list("text").alias("texts"),
        )
        .filter(F.col("length") == F.col("longest"))
    )
    split_points = F.arrow_udf(choose_for_batch, "array<int>").asNondeterministic()(
        "length", "texts"
    )
    return buckets.select("key", split_points.alias("cuts")).dropna()


def _rekey_by_split_points(lines: DataFrame, edits: int) -> DataFrame:
    """Generate each line's segment and probe keys from its bucket's ``cuts``, scoped to that bucket."""
    split_points = F.col("cuts")
    segment = F.col("segment")
    shift = F.col("shift")
    all_probes = F.array(
        *[F.struct(*map(F.lit, probe)) for probe in probes_by_budget(edits)]
    )
    applicable_probes = F.filter(
        all_probes,
        lambda probe: (probe["col1"] == F.size(split_points) - 2)
        & (probe["col2"] == F.col("excess")),
    )
    line_probes = lines.withColumn(
        "excess", F.length("text") - F.element_at(split_points, -1)
    )
    line_probes = line_probes.select(
        "*",
        F.inline(applicable_probes).alias("budget", "shortfall", "segment", "shift"),
    )
    segment_text = F.substring(
        "text",
        split_points[segment] + shift + 1,
        split_points[segment + 1] - split_points[segment],
    )
    return line_probes.select(
        F.xxhash64("key", segment, segment_text).alias("key"),
        "hash",
        F.when((F.col("shortfall") == 0) & (shift == 0), SEGMENT)
        .otherwise(PROBE)
        .alias("role"),
        F.col("size").alias("parent_size"),
    )


def _near_echoes(
    members: DataFrame, firsts: DataFrame, edits: int, min_chars: int, block_lines: int
) -> DataFrame:
    """Return the ``place`` of each distinct line that is a near duplicate of an earlier line.

    Each task compares two blocks at a time.
    """
    num_blocks = F.ceil(F.col("size") / block_lines)
    block_id = F.pmod("hash", num_blocks)
    other_block_id = F.col("other")
    replicated = members.join(firsts, "hash").withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    # Every block pair also compares lines within each block, so only single-block buckets need a self-pair.
    block_pairs = replicated.filter(
        (block_id != other_block_id) | (num_blocks == 1)
    ).groupBy(
        "key", F.least(block_id, other_block_id), F.greatest(block_id, other_block_id)
    )
    block_pairs = block_pairs.agg(
        F.sort_array(F.collect_list(F.struct("place", "text"))).alias("lines")
    )
    compare_udf = F.arrow_udf(
        lambda texts: find_near_duplicate_lines(edits, min_chars, texts), "array<int>"
    ).asNondeterministic()
    compared = block_pairs.select(
        F.col("lines.place").alias("places"), compare_udf("lines.text").alias("echoes")
    )
    duplicate_position = F.explode(
        F.transform("echoes", lambda index: F.col("places")[index])
    )
    return compared.select(duplicate_position.alias("place")).distinct()


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        retained_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(retained_numbers, lambda number: lines[number]), "\n"
        )

    def build_result(lines: Column) -> Column:
        return F.struct(
            F.when(line_numbers.isNull(), F.col("text"))
            .otherwise(join_remaining_lines(lines))
            .alias("text"),
            F.when(F.col("text") != "", F.size(lines))
            .otherwise(0)
            .cast("bigint")
            .alias("n_lines"),
            F.coalesce(line_numbers, F.array()).alias("removed"),
        )

    return let(_split_text_lines(), build_result)
