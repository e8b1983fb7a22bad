"""An FM-index over integer symbols, with batched phrase queries.

See Ferragina and Manzini, "Opportunistic data structures with applications", FOCS 2000.
"""

import numpy as np

from playlytics.llm.kernels.hashing import (
    singleton_mask,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
)

# Right-pads shorter phrases to a common length.
PADDING = -1


class BitVector:
    """A bit vector with constant-time access and rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._before = counts_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def probe(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        word_index = positions >> 6
        prefix_bits = self._words[word_index] << (63 - (positions & 63)).astype(
            np.uint64
        )
        return prefix_bits >> 63 == 1, self._before[word_index] + np.bitwise_count(
            prefix_bits << 1
        )


class WaveletTree:
    """Answers rank queries over a symbol sequence, using one bit vector per tree level.

    The nodes of a level are stored contiguously, all left children first (Claude, Navarro and Ordóñez,
    "The wavelet matrix", 2015), so one vectorized step advances the queries in all of them.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels = []
        for shift in reversed(range(alphabet_size.bit_length())):
            is_right = symbols & (1 << shift) != 0
            self._levels.append((shift, BitVector(is_right)))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
        leaf_offsets = np.flatnonzero(run_start_mask(symbols))
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[leaf_offsets]] = leaf_offsets

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position. Every symbol must occur in the sequence."""
        for shift, level in self._levels:
            _, ones = level.probe(positions)
            positions = np.where(
                symbols >> shift & 1, level.zeros + ones, positions - ones
            )
        return positions - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for _, level in self._levels:
            is_right, ones = level.probe(positions)
            symbols = symbols << 1 | is_right
            positions = np.where(is_right, level.zeros + ones, positions - ones)
        return symbols, positions - self._leaf_starts[symbols]


class FmIndex:
    """A Burrows-Wheeler transform and a suffix array sampled every ``sampling`` text positions.

    The text must end in a sentinel 0 that occurs nowhere else.
    """

    def __init__(self, symbols: np.ndarray, sampling: int = 16) -> None:
        suffixes = suffix_array(symbols)
        self._smaller = counts_to_offsets(np.bincount(symbols))
        self._preceding = WaveletTree(symbols[suffixes - 1], len(self._smaller) - 1)
        is_sampled = suffixes % sampling == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def occurrences(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``phrases`` row and start position of every match. Phrases may only use symbols from the text."""
        active = np.arange(len(phrases))
        bounds = np.repeat([[0], [self._smaller[-1]]], len(phrases), axis=1)
        for column in phrases.T[::-1]:
            symbols = column[active]
            next_bounds = self._smaller[symbols] + self._preceding.rank(symbols, bounds)
            bounds = np.where(symbols == PADDING, bounds, next_bounds)
            has_match = bounds[0] < bounds[1]
            active = active[has_match]
            bounds = bounds[:, has_match]
        counts = bounds[1] - bounds[0]
        return np.repeat(active, counts), self._locate(concat_ranges(bounds[0], counts))

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by following the LF mapping to a sampled row."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled, sample_indices = self._sampled.probe(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_indices[is_sampled]] + steps
            )
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each iteration sorts only the suffixes that are still tied."""
    size, prefix_length = len(symbols), 1
    ranks = symbols.astype(np.int64)
    order = np.arange(size)
    tied = np.arange(size)
    while len(tied):
        suffixes = order[tied]
        keys = (
            ranks[suffixes] << 32
            | ranks[np.minimum(suffixes + prefix_length, size - 1)]
        )
        sort_indices = np.argsort(keys)
        suffixes = suffixes[sort_indices]
        is_run_start = run_start_mask(keys[sort_indices])
        order[tied], ranks[suffixes] = suffixes, np.maximum.accumulate(
            tied * is_run_start
        )
        tied = tied[~singleton_mask(is_run_start)]
        prefix_length = prefix_length * 2
    return order
