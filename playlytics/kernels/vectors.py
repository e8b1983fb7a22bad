"""Dense linear algebra on one block of vectors."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlytics.kernels.arrays import (
    top_n_per_group,
    flatten_lists,
    to_lists,
    to_matrix,
)

# Maximum number of scores held in memory at a time.
_MAX_SCORES_PER_BATCH = 1 << 20

# Relative floating-point tolerance, applied wherever a computed bound is used for pruning.
_ROUNDING_TOLERANCE = 1e-9

# arccos loses half the significant digits when the cosine is near 1.
_ANGLE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class CellDirectory:
    """Per-cell index statistics, used to prune cells without reading them.

    Cell ``cells[i]`` holds vectors with norm at most ``lengths[i]``. Their nearest pivot among the
    unit vectors ``pivots`` has index ``pivot_of[i]`` and is within the angle ``radii[i]``. An index
    partitioned only by norm has no pivots.
    """

    cells: np.ndarray
    lengths: np.ndarray
    pivot_of: np.ndarray
    radii: np.ndarray
    pivots: np.ndarray | None

    def score_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the dot product for each query and cell."""
        query_norms = np.linalg.norm(queries, axis=1, keepdims=True)
        if self.pivots is None:
            return query_norms * self.lengths
        # Vectors assigned to another pivot lie beyond the bisecting hyperplane between it and the query's pivot.
        pivot_scores = queries @ self.pivots.T
        query_pivots = self.pivots[pivot_scores.argmax(axis=1)]
        pivot_distances = np.sqrt(
            np.maximum(2 - 2 * query_pivots @ self.pivots.T, 0) + _ROUNDING_TOLERANCE
        )
        plane_distances = (
            pivot_scores.max(axis=1, keepdims=True) - pivot_scores
        ) / pivot_distances
        plane_bounds = np.sqrt(np.maximum(query_norms**2 - plane_distances**2, 0))[
            :, self.pivot_of
        ]
        angles = np.arccos(
            (pivot_scores / np.where(query_norms > 0, query_norms, 1)).clip(-1, 1)
        )[:, self.pivot_of]
        cone_bounds = query_norms * (
            np.cos(np.maximum(angles - self.radii, 0)) + _ANGLE_TOLERANCE
        )
        return np.minimum(plane_bounds, cone_bounds) * self.lengths


@dataclass(frozen=True)
class CellSearch:
    """Finds the top ``n`` items in one cell for a block of queries.

    With a ``directory``, it also lists the other cells whose upper bound, scaled by ``caution``, is at
    least the query's current ``n``-th best score.
    """

    n: int
    directory: CellDirectory | None = None
    caution: float = 1.0

    def search(self, probes: pa.Table, items: pa.Table) -> pa.Table:
        """Return each probe's ``matches``, updated score threshold (``floor``) and ``further`` cells to search."""
        items = items.sort_by("item").combine_chunks()
        scores_per_query = max(
            len(items), len(self.directory.cells) if self.directory else 0
        )
        blocks = probes.to_batches(
            max_chunksize=max(1, _MAX_SCORES_PER_BATCH // scores_per_query)
        )
        return pa.Table.from_batches(self._search_blocks(blocks, items))

    def _search_blocks(
        self, blocks: list[pa.RecordBatch], items: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        vectors = to_matrix(items["vector"])
        positions = np.asarray(items["place"])
        position_to_column = np.argsort(positions)
        max_norm = np.linalg.norm(vectors, axis=1).max()
        for block in blocks:
            queries = to_matrix(block["vector"])
            thresholds = np.asarray(block["floor"])
            scores = queries @ vectors.T
            skipped_columns = position_to_column[
                flatten_lists(block["skip"]) - positions.min()
            ]
            scores[
                np.asarray(pc.list_parent_indices(block["skip"])), skipped_columns
            ] = -np.inf
            if len(items) >= self.n:
                tolerance = (
                    _ROUNDING_TOLERANCE * max_norm * np.linalg.norm(queries, axis=1)
                )
                thresholds = np.maximum(
                    thresholds, np.partition(scores, -self.n)[:, -self.n] - tolerance
                )
            rows, columns = np.nonzero(scores >= np.nan_to_num(thresholds)[:, None])
            # Rescore with a fixed summation order so equal vectors get equal scores and ties break by key.
            exact_scores = (queries[rows] * vectors[columns]).sum(axis=1)
            top_indices = top_n_per_group(rows, exact_scores, self.n)
            item_ids = items["item"].chunk(0).take(columns[top_indices])
            matches = pa.StructArray.from_arrays(
                [item_ids, exact_scores[top_indices]], ["item", "score"]
            )
            yield pa.record_batch(
                {
                    "query": block["query"],
                    "vector": block["vector"],
                    "floor": thresholds,
                    "matches": to_lists(rows[top_indices], matches, len(block)),
                    "further": self._further_cells(
                        queries, thresholds, items["cell"][0].as_py()
                    ),
                }
            )

    def _further_cells(
        self, queries: np.ndarray, thresholds: np.ndarray, current_cell: int
    ) -> pa.Array:
        if self.directory is None:
            return pa.nulls(len(queries), pa.list_(pa.int64()))
        is_candidate = (
            self.directory.score_bounds(queries) * self.caution >= thresholds[:, None]
        )
        rows, columns = np.nonzero(
            is_candidate & (self.directory.cells != current_cell)
        )
        return to_lists(rows, self.directory.cells[columns], len(queries))


def nearest_pivots(
    vectors: pa.Array, pivots: np.ndarray, labels: np.ndarray
) -> pa.Array:
    """Return the label of the pivot with the highest dot product for each vector."""
    matrix = to_matrix(vectors)
    blocks = np.array_split(
        matrix, 1 + len(matrix) * len(pivots) // _MAX_SCORES_PER_BATCH
    )
    return pa.array(
        np.concatenate([labels[(block @ pivots.T).argmax(axis=1)] for block in blocks])
    )


def angles_to_pivots(
    vectors: pa.Array, pivot_indices: pa.Array, pivots: np.ndarray
) -> pa.Array:
    """Return the angle between each unit vector and its assigned pivot, or a right angle for a zero vector."""
    return pa.array(
        np.arccos(
            (to_matrix(vectors) * pivots[np.asarray(pivot_indices)])
            .sum(axis=1)
            .clip(-1, 1)
        )
    )


def solve_systems(
    augmented: pa.Array, ridge: pa.Array, shared_matrix: np.ndarray
) -> pa.Array:
    """Solve ``(shared_matrix + A + ridge * I) x = b`` for each row, given ``[A | b]`` flattened in row-major order."""
    rank = len(shared_matrix)
    systems = to_matrix(augmented).reshape(-1, rank, rank + 1)
    matrices = (
        shared_matrix
        + systems[:, :, :rank]
        + np.asarray(ridge)[:, None, None] * np.eye(rank)
    )
    solutions = np.linalg.solve(matrices, systems[:, :, rank:]).astype(np.float32)
    return to_lists(
        np.repeat(np.arange(len(systems)), rank), solutions.ravel(), len(systems)
    )
