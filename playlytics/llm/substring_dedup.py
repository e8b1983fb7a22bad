"""Substring deduplication: remove passages found in an earlier document, using sharded Aho-Corasick automata.

The set of repeated passages grows with the corpus, so it cannot fit in one automaton, and running every
document through many automata would take quadratic time. Instead, documents are partitioned into small
shards, and each shard's automaton holds only the passages whose fingerprints occur in that shard.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.llm.common import let, readable, stage, stage_with_aggregates
from playlytics.llm.kernels.passages import cut_shard, window_sightings
from playlytics.llm.sightings import find_repeat_occurrences
from playlytics.operators.frames import broadcast_if_small, union_all, total
from playlytics.operators.skew import salted_join
from playlytics.workspace import release

_RESULT_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, removed array<struct<start bigint, end bigint>>"

# Approximate bytes per word, including its separator. Used to size the fingerprint shuffle.
_BYTES_PER_WORD = 6


def remove_repeated_passages(
    documents: DataFrame, window: int = 13, shard_bytes: int = 1 << 20, passes: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``n_words``, ``n_removed`` and ``removed`` word ranges.

    A word is removed if it is part of ``window`` consecutive words that also occur in a document with a
    smaller id. Words are split on ASCII whitespace, and the remaining words are joined by single spaces.
    Fingerprints only generate candidates; removal requires the automaton to find an exact byte match with
    the earlier document. Fingerprints are shuffled in ``passes`` passes, dividing shuffle disk usage by
    that factor.

    A null text is treated as empty. Rows with the same id are not deduplicated against each other, and a
    row with a null id neither loses words nor causes removals from other rows. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), readable().alias("text"))
    total_bytes = documents.agg(
        total(F.zeroifnull(F.octet_length("text")) + 1)
    ).first()[0]
    num_shards = max(1, math.ceil(total_bytes / shard_bytes))
    # Offset word positions by a hash of the text to distinguish different texts with the same id.
    offset_texts = texts.filter(F.isnotnull("doc_id")).withColumn(
        "origin", F.pmod(F.hash("text"), 2**30)
    )
    matches = find_repeat_occurrences(
        offset_texts,
        partial(window_sightings, window),
        total_bytes // _BYTES_PER_WORD,
        passes,
    )
    candidate_runs = stage(_runs_by_shard(union_all(*matches), window, num_shards))
    release(*matches)

    passages = stage(_read_passages(offset_texts, candidate_runs))
    shard_passages = salted_join(candidate_runs, passages, ["source", "run"])
    patterns = stage(
        shard_passages.groupBy("shard", "passage").agg(F.min("source").alias("source"))
    )
    release(candidate_runs, passages)
    sharded_texts = texts.withColumn(
        "shard", _shard_id(F.coalesce("doc_id", F.xxhash64("text")), num_shards)
    )
    return (
        sharded_texts.groupBy("shard")
        .cogroup(patterns.groupBy("shard"))
        .applyInArrow(cut_shard, _RESULT_SCHEMA)
    )


def _shard_id(doc_id: Column, num_shards: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), num_shards)


def _runs_by_shard(matches: DataFrame, window: int, num_shards: int) -> DataFrame:
    """Return each ``run`` of words (``start``, ``length``) from a ``source`` document that recurs in a ``shard``.

    Windows that are consecutive in both documents are merged. They are aggregated into one bitmask per
    64 source positions, so duplicates of a passage produce identical runs.
    """
    source_position = F.col("earlier_detail")
    window_masks = matches.groupBy(
        "owner",
        F.col("earlier_owner").alias("source"),
        (source_position - source_position % 64).alias("base"),
        (F.col("detail") - source_position).alias("offset"),
    ).agg(
        F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), source_position % 64)
        ).alias("windows")
    )
    mask = F.col("windows")

    def find_boundaries(shifted_mask: Column) -> Column:
        boundary_bits = mask.bitwiseAND(F.bitwise_not(shifted_mask))
        return F.filter(
            F.sequence(F.lit(0), F.lit(63)),
            lambda bit: F.getbit(boundary_bits, bit) == 1,
        )

    def build_run(first_bit: Column, last_bit: Column) -> Column:
        return F.struct(
            (F.col("base") + first_bit).alias("start"),
            (last_bit - first_bit + window).alias("length"),
        )

    runs = F.zip_with(
        find_boundaries(F.shiftleft(mask, 1)),
        find_boundaries(F.shiftrightunsigned(mask, 1)),
        build_run,
    )
    shard = _shard_id(F.col("owner"), num_shards).alias("shard")
    return window_masks.select(shard, "source", F.explode(runs).alias("run")).distinct()


def _read_passages(offset_texts: DataFrame, candidate_runs: DataFrame) -> DataFrame:
    """Extract the ``passage`` for each candidate ``run`` from its ``source`` once, however many shards need it."""
    runs_by_source = candidate_runs.groupBy(F.col("source").alias("doc_id")).agg(
        F.collect_set("run").alias("runs")
    )
    runs_by_source, stats = stage_with_aggregates(
        runs_by_source, runs=total(F.size("runs"))
    )

    def extract_passage(words: Column, run: Column) -> Column:
        start_index = run["start"] - F.col("origin")
        is_in_bounds = (start_index >= 0) & (
            start_index + run["length"] <= F.size(words)
        )
        passage = F.when(
            is_in_bounds,
            F.array_join(F.slice(words, start_index + 1, run["length"]), " "),
        )
        return F.struct(run.alias("run"), passage.alias("passage"))

    all_words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)
    passages = let(
        all_words,
        lambda words: F.transform("runs", lambda run: extract_passage(words, run)),
    )
    sources = offset_texts.join(
        broadcast_if_small(runs_by_source, stats["runs"]), "doc_id"
    )
    return sources.select(F.col("doc_id").alias("source"), F.inline(passages)).filter(
        F.isnotnull("passage")
    )
