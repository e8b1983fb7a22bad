"""Vectorized span hashing and related array indexing utilities."""

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Mix small integer ``salts`` into hashes so that equal hashes match only if their salts also match."""
    return mix64(hashes + salts.astype(np.uint64) * np.uint64(_INVERSE_BASE))


def span_hashes(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each ``symbols[start:end]`` in constant time per span. Symbols must be unsigned."""
    prefix_sums = _powers(_BASE, len(symbols) + 1)
    prefix_sums[1:] *= symbols
    np.cumsum(prefix_sums, out=prefix_sums)
    return salt_hashes(
        (prefix_sums[ends] - prefix_sums[starts])
        * _powers(_INVERSE_BASE, len(prefix_sums))[starts],
        ends - starts,
    )


def sort_duplicate_hashes(
    keys: np.ndarray, *tiebreakers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all duplicate hashes, plus a few false positives, sorted by hash and ``tiebreakers``.

    The second array gives, for each entry, the start of its run of equal hashes in the first array.
    Sorting values is several times faster than an argsort, so an initial sort with the index packed
    into the low bits filters out the many unique hashes.
    """
    index_bits = len(keys).bit_length()
    packed = np.sort(
        keys >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    candidates = (
        packed[~singleton_mask(run_start_mask(packed >> index_bits))]
        & ((1 << index_bits) - 1)
    ).astype(np.int64)
    order = candidates[
        np.lexsort([column[candidates] for column in (*reversed(tiebreakers), keys)])
    ]
    return order, np.maximum.accumulate(
        np.arange(len(order)) * run_start_mask(keys[order])
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def singleton_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask marking runs of length one."""
    return is_run_start & np.roll(is_run_start, -1)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive ranges to their start offsets, followed by the final end offset."""
    return np.cumulative_sum(counts, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def parity_bitmap(bit_indices: np.ndarray, num_words: int) -> np.ndarray:
    """Build a bitmap of ``num_words`` 64-bit words by toggling the bit at each of ``bit_indices``.

    The Hamming distance between two bitmaps is at most the size of their multisets' symmetric difference.
    """
    bitmap = np.zeros(num_words, np.uint64)
    np.bitwise_xor.at(
        bitmap, bit_indices >> 6, np.uint64(1) << (bit_indices & 63).astype(np.uint64)
    )
    return bitmap


def _powers(base: int, count: int) -> np.ndarray:
    """Compute ``count`` consecutive powers modulo 2 ** 64 as the outer product of two small tables."""
    low = np.cumprod(np.full(1024, base, np.uint64))
    high = np.cumprod(np.full(count // len(low) + 1, low[-1]))
    return np.multiply.outer(high, low).ravel()[:count]
