"""Count co-occurrences (shared groups) between the items of two blocks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlytics.kernels.arrays import top_n_per_group, flatten_lists

# Number of pairs held in memory per chunk. A chunk may exceed this by one item's pairs.
_PAIRS_AT_ONCE = 1 << 18

# Cosine similarities that differ by more than this cannot tie when rounded to nine decimal places.
_NEAR_TIE = 2e-9

_FOUND = pa.schema(
    {
        "id": pa.int64(),
        "other_id": pa.int64(),
        "overlap": pa.int64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class TileOverlapCounter:
    """Find item pairs in a tile that share a ``paired`` group and at least ``min_overlap`` groups in total.

    Items are partitioned into blocks by ``id % blocks``. Pairs are emitted in both directions and
    include self-pairs. The ``score`` is the cosine similarity or the overlap count.
    If ``n`` is set, only candidates for each item's top ``n`` neighbors are returned.
    """

    blocks: int
    min_overlap: int
    n: int | None = None
    by_cosine: bool = False

    def receive(self, rows: pa.Table) -> pa.Table:
        """Unpack a tile from rows of packed groups and count its overlaps.

        Cosine scoring also requires one row of ``sizes`` per block.
        """
        packed = rows.filter(rows["ids"].is_valid())
        if not len(packed):
            return _FOUND.empty_table()
        tile = packed.select(["paired", "block", "other_block"]).take(
            pc.list_parent_indices(packed["lengths"])
        )
        for prefix in ("", "other_"):
            ids = flatten_lists(packed[f"{prefix}ids"])
            offsets = np.append(0, flatten_lists(packed[f"{prefix}lengths"])).cumsum(
                dtype=np.int32
            )
            tile = tile.append_column(
                f"{prefix}ids", pa.ListArray.from_arrays(offsets, ids)
            )
            if self.by_cosine:
                sizes = flatten_lists(rows["sizes"])[
                    pc.index_in(ids, pc.list_flatten(rows["sized_ids"])).to_numpy()
                ]
                tile = tile.append_column(
                    f"{prefix}sizes", pa.ListArray.from_arrays(offsets, sizes)
                )
        return self.count(tile)

    def count(self, tile: pa.Table) -> pa.Table:
        """Count the overlaps in a tile.

        ``tile`` has one row per group, with its ``ids`` in ``block`` and its ``other_ids`` in ``other_block``.
        """
        directions = [("", "other_")]
        if tile["block"][0] != tile["other_block"][0]:
            directions.append(("other_", ""))
        return pa.Table.from_batches(
            [
                batch
                for prefixes in directions
                for batch in self._partners(tile, *prefixes)
            ],
            _FOUND,
        )

    def _partners(
        self, tile: pa.Table, left_prefix: str, right_prefix: str
    ) -> Iterator[pa.RecordBatch]:
        prefixes = (left_prefix, right_prefix)
        id_cols = (f"{left_prefix}ids", f"{right_prefix}ids")
        paired = tile.filter(tile["paired"])
        unpaired = tile.filter(pc.invert(tile["paired"]))
        width = 1 + max(int(self._places(tile[name]).max()) for name in id_cols)
        sizes = np.ones((2, width), np.int64)
        if self.by_cosine:
            for item_sizes, prefix in zip(sizes, prefixes):
                item_sizes[self._places(tile[f"{prefix}ids"])] = flatten_lists(
                    tile[f"{prefix}sizes"]
                )

        for rows, columns, overlaps in self._meetings(
            *[paired[name] for name in id_cols], width
        ):
            for offset in range(0, len(unpaired), 64):
                left_masks, right_masks = [
                    self._masks(unpaired[name].slice(offset, 64), width)
                    for name in id_cols
                ]
                overlaps += np.bitwise_count(left_masks[rows] & right_masks[columns])
            eligible_idx = np.flatnonzero(overlaps >= self.min_overlap)
            rows, columns, overlaps = (
                rows[eligible_idx],
                columns[eligible_idx],
                overlaps[eligible_idx],
            )
            scores = overlaps / np.sqrt(sizes[0, rows] * sizes[1, columns])
            top_idx = self._contenders(rows, scores)
            ids = [
                idx[top_idx] * self.blocks + tile[f"{prefix}block"][0].as_py()
                for idx, prefix in zip((rows, columns), prefixes)
            ]
            yield pa.record_batch([*ids, overlaps[top_idx], scores[top_idx]], _FOUND)

    def _meetings(
        self, left: pa.ChunkedArray, right: pa.ChunkedArray, width: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield block-local index pairs and their co-occurrence counts, in chunks that never split a left item."""
        left_idx = self._places(left)
        right_idx = self._places(right)
        lengths = np.asarray(pc.list_value_length(right), np.int64)
        group_ends = np.cumsum(lengths)
        order = np.argsort(left_idx)
        left_idx = left_idx[order]
        groups = np.asarray(pc.list_parent_indices(left))[order]
        item_starts = np.flatnonzero(np.diff(left_idx, prepend=-1))
        pair_offsets = (
            np.cumsum(lengths[groups])[item_starts] - lengths[groups[item_starts]]
        )
        chunk_starts = item_starts[
            np.flatnonzero(np.diff(pair_offsets // _PAIRS_AT_ONCE, prepend=-1))
        ]
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(left_idx)]):
            counts = lengths[groups[start:end]]
            gather_idx = np.repeat(
                group_ends[groups[start:end]] - np.cumsum(counts), counts
            ) + np.arange(counts.sum())
            pair_keys = (
                np.repeat(left_idx[start:end].astype(np.int64) * width, counts)
                + right_idx[gather_idx]
            )
            pair_keys, overlaps = np.unique(pair_keys, return_counts=True)
            yield *np.divmod(pair_keys, width), overlaps

    def _masks(self, groups: pa.ChunkedArray, width: int) -> np.ndarray:
        """Build a membership bitmask over up to 64 groups for each block-local item index."""
        masks = np.zeros(width, np.uint64)
        bits = np.asarray(pc.list_parent_indices(groups)).astype(np.uint64)
        np.bitwise_or.at(masks, self._places(groups), np.uint64(1) << bits)
        return masks

    def _contenders(self, item_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        if self.n is None:
            return np.arange(len(item_idx))
        if not self.by_cosine:
            return top_n_per_group(item_idx, scores, self.n)
        # A cosine score may tie with the n-th after rounding, so also keep the first n neighbors at each such score.
        order = np.lexsort((-scores, item_idx))
        item_idx = item_idx[order]
        scores = scores[order]
        positions = np.arange(len(order))
        cutoff_idx = np.minimum(
            np.searchsorted(item_idx, item_idx) + self.n - 1, positions
        )
        is_run_start = (np.diff(item_idx, prepend=-1) != 0) | (
            np.diff(scores, prepend=0) != 0
        )
        tie_rank = positions - np.maximum.accumulate(positions * is_run_start)
        return order[(scores >= scores[cutoff_idx] - _NEAR_TIE) & (tie_rank < self.n)]

    def _places(self, ids: pa.ChunkedArray) -> np.ndarray:
        return flatten_lists(ids) // self.blocks
