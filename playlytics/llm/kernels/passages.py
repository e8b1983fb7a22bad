"""Word window fingerprinting and per-shard removal of duplicate passages using Aho-Corasick."""

from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa

from playlytics.llm.kernels.hashing import concat_ranges
from playlytics.llm.kernels.sightings import Sightings
from playlytics.llm.kernels.texts import Words

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RESULT_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed", pa.list_(_SPAN_TYPE)),
    ]
)


def window_sightings(size: int, rows: pa.RecordBatch) -> Sightings:
    """Return each window's fingerprint, ``doc_id`` and position, offset by the row's ``origin``."""
    keys, counts = Words(rows["text"]).windows(size)
    positions = concat_ranges(np.asarray(rows["origin"]), counts).astype(np.int32)
    return Sightings(keys, np.repeat(np.asarray(rows["doc_id"]), counts), positions)


def cut_shard(documents: pa.Table, passages: pa.Table) -> pa.Table:
    """Remove from each document every occurrence of a ``passage`` whose ``source`` has a smaller id."""
    automaton = ahocorasick.Automaton()
    for passage, source in zip(
        _to_utf8_bytes(passages["passage"]), passages["source"].to_pylist()
    ):
        automaton.add_word(_join_with_boundaries(passage), (len(passage) + 1, source))
    automaton.make_automaton()
    find_matches = automaton.iter if len(passages) else lambda _: ()
    rows = zip(documents["doc_id"].to_pylist(), _to_utf8_bytes(documents["text"]))
    results = pa.array(
        [_remove_passages(doc_id, text, find_matches) for doc_id, text in rows],
        _RESULT_TYPE,
    )
    return pa.Table.from_struct_array(results).add_column(
        0, "doc_id", documents["doc_id"]
    )


def _remove_passages(
    doc_id: int | None, text: bytes, find_matches: Callable
) -> tuple[bytes, int, int, list[tuple[int, int]]]:
    words = text.split()
    padded_text = _join_with_boundaries(b" ".join(words))
    matches = () if doc_id is None else find_matches(padded_text)
    merged_spans = []
    for start, end in sorted(
        (end - length, end) for end, (length, source) in matches if source < doc_id
    ):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1][1] = max(merged_spans[-1][1], end)
        else:
            merged_spans.append([start, end])

    # Spans start and end on the spaces around their words, so counting spaces gives word indices.
    retained_words = []
    removed_spans = []
    word_index = 0
    char_offset = 0
    for start, end in merged_spans:
        start_word = word_index + padded_text.count(" ", char_offset, start)
        retained_words += words[word_index:start_word]
        word_index = start_word + padded_text.count(" ", start, end)
        char_offset = end
        removed_spans.append((start_word, word_index))
    retained_words += words[word_index:]
    return (
        b" ".join(retained_words),
        len(words),
        len(words) - len(retained_words),
        removed_spans,
    )


def _to_utf8_bytes(texts: pa.ChunkedArray) -> list[bytes]:
    return texts.cast(pa.binary()).to_pylist()


def _join_with_boundaries(words: bytes) -> str:
    """Decode to one character per byte and pad with spaces so that only whole words match."""
    return f" {words.decode('latin-1')} "
