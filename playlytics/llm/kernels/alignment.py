"""Banded, bit-parallel edit distance over any symbols: characters, words or shingles."""

from bisect import bisect_left
from collections.abc import Sequence

# The cost per step is constant up to this many diagonals, so a narrower initial band would be no faster.
_INITIAL_BAND_WIDTH = 512


def within_edit_distance(first: Sequence, second: Sequence, max_distance: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_distance``."""
    shorter, longer = sorted((first, second), key=len)
    length_diff = len(longer) - len(shorter)
    if length_diff > max_distance:
        return False
    shorter, longer = _strip_prefix_and_reverse(
        *_strip_prefix_and_reverse(shorter, longer)
    )
    if len(longer) <= max_distance:
        return True
    band_width = length_diff + _INITIAL_BAND_WIDTH
    while band_width < max_distance:
        if _fits_band(shorter, longer, band_width):
            return True
        band_width *= 4
    return _fits_band(shorter, longer, max_distance)


def _strip_prefix_and_reverse(
    shorter: Sequence, longer: Sequence
) -> tuple[Sequence, Sequence]:
    """Strip the common prefix and return both sequences reversed."""
    prefix_length = bisect_left(
        range(1, len(shorter) + 1),
        True,
        key=lambda size: shorter[:size] != longer[:size],
    )
    return shorter[prefix_length:][::-1], longer[prefix_length:][::-1]


def _fits_band(shorter: Sequence, longer: Sequence, max_distance: int) -> bool:
    """Check the distance bound with Myers' recurrence on a sliding band of the DP matrix, one bit per diagonal.

    See Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances", 2003.
    The distance is tracked along the final cell's diagonal, where it is non-decreasing.
    """
    distance = len(longer) - len(shorter)
    slack = (max_distance - distance) // 2
    lookahead = distance + slack
    target_bit = 1 << lookahead
    bottom_bit = 1 << lookahead + slack
    band_mask = 2 * bottom_bit - 1
    vert_pos = band_mask >> slack << slack
    vert_neg = 0
    # For each symbol: the row where it last entered the band, and its match bitmask at that row.
    symbol_masks = {}
    for row in range(lookahead + len(shorter)):
        if row < len(longer):
            last_row, mask = symbol_masks.get(longer[row], (0, 0))
            symbol_masks[longer[row]] = row, mask >> row - last_row | bottom_bit
        if row < lookahead:
            continue
        last_row, mask = symbol_masks.get(shorter[row - lookahead], (0, 0))
        matches = mask >> row - last_row
        diag_zero = (
            ((matches & vert_pos) + vert_pos) ^ vert_pos | matches | vert_neg
        ) & band_mask
        if not diag_zero & target_bit:
            distance += 1
            if distance > max_distance:
                return False
        horiz_pos = vert_neg | band_mask ^ (diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = horiz_neg | band_mask ^ (diag_zero >> 1 | horiz_pos)
        vert_neg = diag_zero >> 1 & horiz_pos
    return True
