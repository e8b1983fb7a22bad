"""Conversions between Arrow list columns and NumPy arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a one-dimensional NumPy array."""
    return np.asarray(pc.list_flatten(lists))


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix with one row per list."""
    return flatten_lists(lists).astype(np.float64).reshape(len(lists), -1)


def to_lists(
    parent_indices: np.ndarray, values: pa.Array | np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group values into ``num_lists`` lists by ``parent_indices``, which must be sorted in ascending order."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def top_n_per_group(group_ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the top ``n`` scores per group, ordered by group. Ties go to the lower index."""
    order = np.lexsort((-scores, group_ids))
    sorted_group_ids = group_ids[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_group_ids, sorted_group_ids) < n
    ]
