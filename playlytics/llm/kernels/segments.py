"""Segment-based blocking keys for near-duplicate lines, and verification of the candidate pairs."""

from bisect import bisect_left
from collections import Counter, defaultdict
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlytics.llm.kernels.alignment import within_edit_distance
from playlytics.llm.kernels.hashing import (
    mix64,
    counts_to_offsets,
    parity_bitmap,
    salt_hashes,
    span_hashes,
)
from playlytics.llm.kernels.sightings import Sightings
from playlytics.llm.kernels.texts import slice_by_bytes

# Key roles: one of the line's own segments, or a probe substring that may match another line's segment.
SEGMENT, PROBE = 0, 1

_SKETCH_WORDS = 4

# Re-segmenting is worth another shuffle if at most this fraction of the candidate pairs remains.
_MAX_REMAINING_PAIR_RATIO = 0.5


def probes(edits: int) -> list[tuple[int, int, int]]:
    """List where a line may contain a segment of a shorter or equal-length line, as (length difference, segment, shift).

    At least one segment is unedited and has no more edits than segments on either side of it,
    which bounds the shift (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(edits + 1)
        for segment in range(edits + 1)
        for shift in range(
            max(-segment, length_diff - edits + segment),
            min(segment, length_diff + edits - segment) + 1,
        )
    ]


def probes_by_budget(edits: int) -> list[tuple[int, int, int, int]]:
    """Return the ``probes`` for every edit budget from one to ``edits``, each prefixed with its budget."""
    return [
        (budget, *probe)
        for budget in range(min(edits, 1), edits + 1)
        for probe in probes(budget)
    ]


def edit_budget(edits: int, min_chars: int, lengths: np.ndarray) -> np.ndarray:
    """Return the maximum edit distance per line length: ``edits``, scaled down proportionally below ``min_chars``."""
    return np.minimum(lengths, min_chars) * edits // min_chars


def segment_sightings(edits: int, min_chars: int, rows: pa.RecordBatch) -> Sightings:
    """Return each line's segments and probes, keyed by content, segment index and the indexed line's length."""
    code_points, offsets = _code_points(rows["text"])
    budget, length_diff, segment, shift = np.array(probes_by_budget(edits)).T
    # Lookup table of applicable probes by line length. Longer lines are clipped to the last row.
    probe_mask = (
        edit_budget(
            edits, min_chars, np.arange(min_chars + edits + 1)[:, None] - length_diff
        )
        == budget
    )
    line, probe = np.nonzero(probe_mask.take(np.diff(offsets), axis=0, mode="clip"))
    length = np.diff(offsets)[line] - length_diff[probe]
    segment_index = segment[probe]
    base_offset = offsets[line] + shift[probe]
    num_segments = budget[probe] + 1
    starts = base_offset + length * segment_index // num_segments
    ends = base_offset + length * (segment_index + 1) // num_segments
    keys = salt_hashes(
        span_hashes(code_points, starts, ends), length * (edits + 1) + segment_index
    )
    roles = np.where((length_diff == 0) & (shift == 0), SEGMENT, PROBE).astype(np.int32)
    return Sightings(keys, np.asarray(rows["hash"])[line], roles[probe])


def telling_cuts(edits: int, length: int, lines: list[str]) -> list[int] | None:
    """Choose boundaries for ``edits + 1`` segments that produce few key collisions among the distinct ``lines``.

    Boundaries run from 0 to ``length`` with no empty segments. Return None if even the best split prunes too few pairs.
    """
    shifts = defaultdict(list)
    for length_diff, segment, shift in probes(edits):
        shifts[length + length_diff, segment].append(shift)

    @cache
    def count_collisions(segment: int, start: int, end: int) -> int:
        keys = (
            {line[start + shift : end + shift] for shift in shifts[len(line), segment]}
            for line in lines
        )
        return sum(
            size * (size - 1) for size in Counter(chain.from_iterable(keys)).values()
        )

    def split_greedily(limit: int) -> list[int] | None:
        bounds, ends = [0], range(length + 1)
        for segment in range(edits + 1):
            start = bounds[-1]
            bounds.append(
                bisect_left(
                    ends,
                    True,
                    start + 1,
                    key=lambda end: count_collisions(segment, start, end) <= limit,
                )
            )
        return [*bounds[:-1], length] if bounds[-1] <= length else None

    max_collisions = int(_MAX_REMAINING_PAIR_RATIO * len(lines) * (len(lines) - 1))
    bounds = split_greedily(
        bisect_left(
            range(max_collisions),
            True,
            key=lambda limit: split_greedily(limit) is not None,
        )
    )
    return (
        bounds
        if bounds
        and sum(map(count_collisions, range(edits + 1), bounds, bounds[1:]))
        < max_collisions
        else None
    )


def find_near_duplicate_lines(
    edits: int, min_chars: int, tiles: pa.ListArray
) -> pa.ListArray:
    """For each tile, return the indices of lines that match an earlier line within the shorter one's ``edit_budget``.

    An edit changes at most four character bigrams, so pairs whose bigram parity sketches differ
    by more than four bits per allowed edit skip the edit distance check.
    """
    lines, duplicate_indices = tiles.flatten(), []
    sketches = np.concatenate(
        [_pair_sketches(lines[row_slice]) for row_slice in slice_by_bytes(lines)]
    ).T.copy()
    budgets = edit_budget(edits, min_chars, np.asarray(pc.utf8_length(lines)))
    for start, end in pairwise(
        counts_to_offsets(np.asarray(tiles.value_lengths())).tolist()
    ):
        tile = (
            lines[start:end].to_pylist(),
            sketches[:, start:end],
            budgets[start:end].tolist(),
        )
        duplicate_indices.append(
            [
                index
                for index in range(1, end - start)
                if _matches_earlier_line(*tile, index)
            ]
        )
    return pa.array(duplicate_indices, pa.list_(pa.int32()))


def _matches_earlier_line(
    texts: list[str], sketches: np.ndarray, budgets: list[int], index: int
) -> bool:
    hamming_distances = np.bitwise_count(
        sketches[:, :index] ^ sketches[:, index, None]
    ).sum(axis=0, dtype=np.uint16)
    candidates = np.flatnonzero(hamming_distances <= 4 * budgets[index])
    return any(
        within_edit_distance(
            texts[candidate], texts[index], min(budgets[candidate], budgets[index])
        )
        for candidate in candidates[hamming_distances[candidates].argsort()]
    )


def _code_points(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    joined = "".join(lines.to_numpy(zero_copy_only=False))
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), counts_to_offsets(
        np.asarray(pc.utf8_length(lines))
    )


def _pair_sketches(lines: pa.Array) -> np.ndarray:
    code_points, offsets = _code_points(lines)
    line_indices = np.repeat(np.arange(len(lines)), np.diff(offsets))
    bigram_hashes = mix64(
        code_points[:-1].astype(np.uint64) << 32 | code_points[1:]
    ).view(np.int64)
    bit_indices = line_indices[1:] * (64 * _SKETCH_WORDS) + (
        bigram_hashes & (64 * _SKETCH_WORDS - 1)
    )
    return parity_bitmap(
        bit_indices[line_indices[1:] == line_indices[:-1]], len(lines) * _SKETCH_WORDS
    ).reshape(-1, _SKETCH_WORDS)
