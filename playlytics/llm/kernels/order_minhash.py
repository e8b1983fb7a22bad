"""Order MinHash text signatures and edit distance verification of candidate pairs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlytics.llm.kernels.alignment import within_edit_distance
from playlytics.llm.kernels.hashing import (
    mix64,
    counts_to_offsets,
    parity_bitmap,
    concat_ranges,
    salt_hashes,
    sort_duplicate_hashes,
)
from playlytics.llm.kernels.texts import Words, to_list_array, slice_by_bytes

_BITS_PER_SHINGLE = 8
_SAMPLED_SENTINEL = np.uint64(2**64 - 1)
_POSITION_MASK = np.uint64(2**32 - 1)


def signatures(shingle: int, bands: int, samples: int, texts: pa.Array) -> pa.ListArray:
    """For each text and band, hash the ``samples`` lowest-ranked shingles in text order."""
    hashes, counts = _hash_shingles(texts, shingle)
    occurrence_hashes = _hash_with_occurrence(hashes, counts)
    starts = counts_to_offsets(counts)[:-1]
    # Pack each shingle's position into the low bits of its rank, so the minimum also gives the argmin.
    high_bits = occurrence_hashes & ~_POSITION_MASK
    positions = concat_ranges(np.zeros_like(counts), counts).view(np.uint64)
    multipliers = mix64(np.arange(1, bands + 1, dtype=np.uint64)) | 1
    sampled_indices = np.empty((samples, len(texts), bands), np.int64)
    ranks = np.empty_like(high_bits)
    for band, multiplier in enumerate(multipliers):
        np.bitwise_or(
            np.multiply(high_bits, multiplier, out=ranks), positions, out=ranks
        )
        for sample in range(samples):
            min_positions = (np.minimum.reduceat(ranks, starts) & _POSITION_MASK).view(
                np.int64
            )
            sampled_indices[sample, :, band] = starts + np.minimum(
                min_positions, counts - 1
            )
            ranks[sampled_indices[sample, :, band]] = _SAMPLED_SENTINEL
    keys = multipliers
    for indices in np.sort(sampled_indices, axis=0):
        keys = mix64(keys ^ occurrence_hashes[indices])
    return to_list_array(np.arange(len(texts) + 1) * bands, keys.ravel().view(np.int64))


def align(
    shingle: int, edit_share: float, firsts: pa.Array, seconds: pa.Array
) -> pa.BooleanArray:
    """Check whether each pair's shingle edit distance is at most ``edit_share`` of the longer sequence's length."""
    pairs = zip(
        _shingle_sequences(firsts, shingle), _shingle_sequences(seconds, shingle)
    )
    return pa.array(
        [_is_near_duplicate(first, second, edit_share) for first, second in pairs],
        pa.bool_(),
    )


def link_strays(shingle: int, edit_share: float, tile: pa.Table) -> pa.Table:
    """Return enough edges between components to connect each ``stray`` row to all its near duplicates in the tile.

    Parity sketches prune most pairs, since an edit adds or removes at most two shingles. The
    remaining candidates are verified nearest first and skipped once their components are connected.
    """
    sequences = _shingle_sequences(tile["text"].combine_chunks(), shingle)
    initial_components = np.asarray(tile["component"])
    counts = np.array(list(map(len, sequences)))
    occurrence_hashes = _hash_with_occurrence(np.concatenate(sequences), counts)
    sketch_words = 1 + int(counts.mean()) * _BITS_PER_SHINGLE // 64
    bit_indices = np.repeat(np.arange(len(tile)) * 64 * sketch_words, counts) + (
        occurrence_hashes % (64 * sketch_words)
    ).view(np.int64)
    sketches = parity_bitmap(bit_indices, len(tile) * sketch_words).reshape(
        -1, sketch_words
    )
    shingle_sets = np.split(occurrence_hashes, np.cumsum(counts))
    components = initial_components.copy()
    edges = []
    for query in np.flatnonzero(tile["stray"]):
        max_edits = (edit_share * np.maximum(counts, counts[query])).astype(np.int64)
        max_set_diff = 2 * max_edits - np.abs(counts - counts[query])
        candidates = np.flatnonzero(
            (max_set_diff >= max_edits) & (components != components[query])
        )
        slack = max_set_diff[candidates] - np.bitwise_count(
            sketches[candidates] ^ sketches[query]
        ).sum(axis=1, dtype=np.int64)
        for candidate in candidates[slack >= 0][np.argsort(-slack[slack >= 0])]:
            if (
                components[candidate] != components[query]
                and len(
                    np.setxor1d(
                        shingle_sets[query], shingle_sets[candidate], assume_unique=True
                    )
                )
                <= max_set_diff[candidate]
                and _is_near_duplicate(
                    sequences[query], sequences[candidate], edit_share
                )
            ):
                components[components == components[candidate]] = components[query]
                edges.append((initial_components[query], initial_components[candidate]))
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["source", "target"]
    )


def _is_near_duplicate(
    first: np.ndarray, second: np.ndarray, edit_share: float
) -> bool:
    return within_edit_distance(
        first.tolist(), second.tolist(), int(edit_share * max(len(first), len(second)))
    )


def _hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    return Words(pc.utf8_lower(texts)).windows(size, at_least=1)


def _shingle_sequences(texts: pa.Array, size: int) -> list[np.ndarray]:
    hashed_slices = (
        _hash_shingles(texts[row_slice], size) for row_slice in slice_by_bytes(texts)
    )
    return [
        sequence
        for hashes, counts in hashed_slices
        for sequence in np.split(hashes, np.cumsum(counts))[:-1]
    ]


def _hash_with_occurrence(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Salt each shingle hash with its number of earlier occurrences in the same text."""
    order, run_starts = sort_duplicate_hashes(
        salt_hashes(hashes, np.repeat(np.arange(len(counts)), counts)),
        np.arange(len(hashes)),
    )
    occurrences = np.zeros(len(hashes), np.int64)
    occurrences[order] = np.arange(len(order)) - run_starts
    return salt_hashes(hashes, occurrences)
