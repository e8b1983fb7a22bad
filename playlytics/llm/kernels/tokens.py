"""Encode text columns as packed token ids and decode them. Each distinct word in a slice is tokenized once."""

import re
from array import array
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from playlytics.llm.kernels.backtracking import encode_word
from playlytics.llm.kernels.hashing import counts_to_offsets
from playlytics.llm.kernels.texts import (
    SLICE_BYTES,
    Words,
    to_list_array,
    apply_in_slices,
    to_struct_array,
)

# Outside printable Latin, Unicode composition applies, and case mappings and letter classes vary by Unicode version.
_NON_PLAIN_CHAR_PATTERN = r"[^\x{21}-\x{7E}\x{A1}-\x{12F}]"

# A worker clears its word cache or token pair cache when it exceeds this many entries.
_MAX_CACHE_SIZE = 250_000


def encode(shared: Broadcast, texts: pa.Array) -> pa.BinaryArray:
    """Encode each text as token ids packed into little-endian 32-bit integers."""
    splitter, tables, special_tokens, word_cache = shared.value
    for cache in (word_cache, tables.compatible):
        if len(cache) > _MAX_CACHE_SIZE:
            cache.clear()
    chunks = Words(texts)
    distinct_chunks, chunk_codes = chunks.encoded()
    words = Words(_pre_tokenize(splitter, distinct_chunks))
    distinct_words, word_codes = words.encoded()

    def encode_and_cache(word: bytes) -> bytes:
        return word_cache.setdefault(
            word,
            special_tokens.get(word) or array("I", encode_word(tables, word)).tobytes(),
        )

    ids = [
        word_cache.get(word) or encode_and_cache(word)
        for word in distinct_words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    ]
    ids_by_chunk = pc.binary_join(
        to_list_array(words.bounds, pa.array(ids, pa.binary()).take(word_codes)), b""
    )
    return pc.binary_join(
        to_list_array(chunks.bounds, ids_by_chunk.take(chunk_codes)), b""
    )


def encode_as_lists(shared: Broadcast, texts: pa.Array) -> pa.ListArray:
    """Encode each text as a list of token ids."""
    return to_list_array(*_unpack_token_ids(encode(shared, texts)))


def decode(texts: pa.StringArray, packed: pa.Array) -> pa.StringArray:
    """Decode packed ids to space-separated tokens, skipping unknown ids. ``texts`` holds the token strings by id."""
    offsets, ids = _unpack_token_ids(packed)
    unknown = np.flatnonzero(ids.view(np.uint32) >= len(texts))
    return pc.binary_join(
        to_list_array(
            offsets - np.searchsorted(unknown, offsets),
            texts.take(np.delete(ids, unknown)),
        ),
        " ",
    )


def round_trip(
    shared: Broadcast, token_texts: pa.StringArray, texts: pa.Array
) -> pa.StructArray:
    """Return each text's packed ``token_ids`` and the text ``decoded`` from them."""
    packed = encode(shared, texts)
    return to_struct_array(
        token_ids=packed,
        decoded=apply_in_slices(partial(decode, token_texts), SLICE_BYTES)(packed),
    )


def _unpack_token_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return counts_to_offsets(np.asarray(pc.binary_length(packed))) // 4, np.frombuffer(
        b"".join(packed.to_pylist()), "<i4"
    )


def _pre_tokenize(splitter: SimpleNamespace, chunks: pa.StringArray) -> pa.StringArray:
    """Split whitespace-free chunks into space-separated normalized words and special tokens."""

    def pre_tokenize_fallback(chunk: str) -> str:
        parts = re.split(f"({splitter.specials})", chunk)
        for index in range(0, len(parts), 2):
            words = splitter.pre_tokenizer.pre_tokenize_str(
                splitter.normalizer.normalize_str(parts[index])
            )
            parts[index] = " ".join(word for word, _ in words)
        return " ".join(parts)

    needs_fallback = pc.match_substring_regex(
        chunks, f"{_NON_PLAIN_CHAR_PATTERN}|{splitter.specials}"
    )
    fallback_results = pa.array(
        map(pre_tokenize_fallback, chunks.filter(needs_fallback).to_pylist()),
        pa.string(),
    )
    return pc.replace_with_mask(
        pc.replace_substring_regex(pc.utf8_lower(chunks), splitter.word, r"\0 "),
        needs_fallback,
        fallback_results,
    )
