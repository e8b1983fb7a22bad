"""Detect and remove passages of training text that overlap with a benchmark."""

import math
import string
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.llm.common import (
    let,
    limit_arrow_batches,
    apply_text_kernel,
    readable,
    unused_column_name,
    stage,
    stage_with_aggregates,
)
from playlytics.llm.kernels.phrase_search import encode_phrases, search_shard
from playlytics.operators.frames import total
from playlytics.workspace import release

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_POSITIONS_SCHEMA = "array<struct<word bigint, byte bigint>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    into: str = "contamination",
    shard_bytes: int = 2 << 20,
    block_bytes: int = 64 << 20,
) -> DataFrame:
    """Add a struct column ``into`` with ``n_words``, ``n_hit``, the sorted ``item_ids`` and the ``spans`` to remove.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A phrase is an
    n-gram of ``window`` words from a ``benchmark`` item (``item_id``, ``text``), or the whole item if it is
    shorter. Every word in a match counts as a hit. A span's ``start`` and exclusive ``end`` each hold a
    ``word`` index and a UTF-8 ``byte`` offset; overlapping or adjacent spans are merged.

    The documents are not shuffled: each task builds an FM-index for every ``shard_bytes`` of its text.
    Phrases are broadcast in blocks of about ``block_bytes``, with one pass over the documents per block.

    Null text has no words, and each row is checked independently, regardless of its id. Duplicate item
    ids are listed once; an item with a null id produces hits but is not listed. All other columns
    pass through unchanged.
    """
    limit_arrow_batches(documents.sparkSession)
    phrases, metrics = stage_with_aggregates(
        _extract_phrases(benchmark, window), size=total("bytes")
    )
    num_blocks = max(1, math.ceil(metrics["size"] / block_bytes))
    item_type = phrases.schema["items"].dataType.simpleString()
    return_type = f"n_words bigint, starts {_POSITIONS_SCHEMA}, ends {_POSITIONS_SCHEMA}, items array<{item_type}>"
    temp_column = unused_column_name(documents, f"{into}_in_block")
    staged = []
    for block_index in range(num_blocks):
        block = phrases.filter(F.pmod(F.xxhash64("words"), num_blocks) == block_index)
        broadcast = documents.sparkSession.sparkContext.broadcast(
            encode_phrases(block.toArrow())
        )
        matches = apply_text_kernel(
            partial(search_shard, broadcast),
            return_type,
            "text",
            slice_bytes=shard_bytes,
        )
        combined = (
            _combine_matches(F.col(into), F.col(temp_column))
            if block_index
            else F.col(temp_column)
        )
        documents = (
            documents.withColumn(temp_column, matches)
            .withColumn(into, combined)
            .drop(temp_column)
        )
        if block_index < num_blocks - 1:
            documents = stage(documents)
            broadcast.unpersist()
            release(*staged)
            staged = [documents]
    release(phrases)
    return documents.withColumn(
        into, F.explode(F.array(_summarize_matches(F.col(into))))
    )


def remove_spans(text: Column | str, spans: Column) -> Column:
    """Remove the spans found by ``find_contamination``. Surrounding separators are kept, so words are never joined."""

    def extract_clean_segments(utf8: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"]["byte"])
        ends = F.concat(spans["start"]["byte"], F.array(F.length(utf8)))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(utf8, start + 1, end - start).cast("string"),
        )

    cleaned = F.array_join(
        let(readable(text).cast("binary"), extract_clean_segments), ""
    )
    return F.coalesce(F.when(F.size(spans) > 0, cleaned), text)


def _extract_phrases(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct phrases as ``words``, with their source ``items`` and approximate size in ``bytes``."""
    lowercased = F.translate(readable(), string.ascii_uppercase, string.ascii_lowercase)
    items = benchmark.select(
        "item_id",
        F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words"),
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    ngrams = F.explode(
        F.transform(starts, lambda start: F.slice("words", start, window))
    )
    phrases = items.filter(F.size("words") > 0).select("item_id", ngrams.alias("words"))
    deduped = phrases.groupBy("words").agg(F.collect_set("item_id").alias("items"))
    return deduped.withColumn(
        "bytes", F.octet_length(F.struct("words", "items").cast("string"))
    )


def _combine_matches(previous: Column, current: Column) -> Column:
    arrays = [
        F.concat(previous[name], current[name]).alias(name)
        for name in ("starts", "ends", "items")
    ]
    return F.struct(current["n_words"].alias("n_words"), *arrays)


def _summarize_matches(matches: Column) -> Column:
    def build_summary(spans: Column) -> Column:
        zero = F.lit(0).cast("bigint")
        return F.struct(
            matches["n_words"].alias("n_words"),
            F.aggregate(
                spans, zero, lambda acc, s: acc + s["end"]["word"] - s["start"]["word"]
            ).alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten(matches["items"]))).alias(
                "item_ids"
            ),
            spans.alias("spans"),
        )

    sorted_spans = F.zip_with(
        F.sort_array(matches["starts"]), F.sort_array(matches["ends"]), _make_span
    )
    return let(let(sorted_spans, _merge_intervals), build_summary)


def _merge_intervals(marks: Column) -> Column:
    """Merge intervals whose starts and ends are sorted independently, splitting where a start exceeds the prior end."""

    def has_gap_after(index: Column) -> Column:
        return F.coalesce(
            F.get(marks, index + 1)["start"]["word"]
            > F.get(marks, index)["end"]["word"],
            F.lit(True),
        )

    starts = F.filter(marks["start"], lambda _, index: has_gap_after(index - 1))
    ends = F.filter(marks["end"], lambda _, index: has_gap_after(index))
    return F.zip_with(starts, ends, _make_span)


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))
