"""Map-side and reduce-side kernels for the shuffle that groups equal fingerprints."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playlytics.kernels.arrays import flatten_lists
from playlytics.llm.kernels.hashing import run_start_mask, sort_duplicate_hashes
from playlytics.llm.kernels.texts import to_list_array, sliced_batches

# Target number of occurrences a task processes per block. Each takes 20 bytes.
BLOCK_SIGHTINGS = 500_000


class Sightings(NamedTuple):
    """Fingerprint occurrences as parallel arrays: unsigned 64-bit ``key``, 64-bit ``owner``, 32-bit ``detail``."""

    key: np.ndarray
    owner: np.ndarray
    detail: np.ndarray

    def take(self, indices: np.ndarray) -> "Sightings":
        """Return the occurrences at the given indices."""
        return Sightings(*[column[indices] for column in self])


def make_bucket_packer(
    extract: Callable[[pa.RecordBatch], Sightings],
    num_buckets: int,
    num_passes: int,
    pass_index: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a function that packs occurrences whose keys belong to this pass into one row per block and bucket.

    Within a block, only a key's smallest owner is partitioned by the key alone. The other owners, plus
    a copy of the smallest, are partitioned with a per-block salt so that hot keys do not cause skew.
    """

    def pack_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = map(extract, sliced_batches(batches, "text"))
        for block in _iter_blocks(
            part.take(np.flatnonzero((part.key >> 48) % num_passes == pass_index))
            for part in parts
        ):
            first_idx, duplicate_idx, match_idx = _split_by_first_owner(block)
            salted_idx = np.concatenate(
                [duplicate_idx, match_idx[run_start_mask(match_idx)]]
            )
            bucket_ids = np.concatenate(
                [
                    block.key[first_idx],
                    block.key[salted_idx] + block.owner.view(np.uint64).sum(),
                ]
            )
            bucket_ids = (bucket_ids % num_buckets).astype(
                np.min_scalar_type(num_buckets)
            )
            order = np.argsort(bucket_ids, kind="stable")
            bucket_ids, bucketed = bucket_ids[order], block.take(
                np.concatenate([first_idx, salted_idx])[order]
            )
            starts = np.flatnonzero(run_start_mask(bucket_ids))
            columns = [
                to_list_array(np.append(starts, len(bucket_ids)), column)
                for column in _with_signed_keys(bucketed)
            ]
            yield pa.record_batch(
                [bucket_ids[starts].astype(np.int32), *columns],
                ["bucket", *Sightings._fields],
            )

    return pack_buckets


def match(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each occurrence in a bucket with one that has the same key and a smaller owner, if any.

    Only the occurrences of each key's smallest owner stay in memory between blocks.
    """
    first_occurrences = []
    for block in _iter_blocks(
        Sightings(*[flatten_lists(batch[name]) for name in Sightings._fields])
        for batch in parcels
    ):
        combined = _concat_occurrences(
            [*first_occurrences, block._replace(key=block.key.view(np.uint64))]
        )
        first_idx, duplicate_idx, match_idx = _split_by_first_owner(combined)
        first_occurrences = [combined.take(first_idx)]
        columns = [
            *_with_signed_keys(combined.take(duplicate_idx)),
            combined.owner[match_idx],
            combined.detail[match_idx],
        ]
        yield pa.record_batch(
            columns, [*Sightings._fields, "earlier_owner", "earlier_detail"]
        )


def _split_by_first_owner(
    occurrences: Sightings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate occurrences and split them by whether they belong to their key's smallest owner.

    Return three index arrays: the smallest owners' occurrences, the other owners' occurrences,
    and a matching smallest-owner occurrence for each entry in the second array.
    """
    order, group_starts = sort_duplicate_hashes(*occurrences)
    ordered = occurrences.take(order)
    is_later_owner = ordered.owner != ordered.owner[group_starts]
    is_distinct = (
        run_start_mask(group_starts)
        | run_start_mask(ordered.owner)
        | run_start_mask(ordered.detail)
    )
    first_owner_mask = np.ones(len(occurrences.key), bool)
    first_owner_mask[order] = is_distinct & ~is_later_owner
    return (
        np.flatnonzero(first_owner_mask),
        order[is_distinct & is_later_owner],
        order[group_starts[is_distinct & is_later_owner]],
    )


def _iter_blocks(parts: Iterable[Sightings]) -> Iterator[Sightings]:
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += len(part.key)
        if size >= BLOCK_SIGHTINGS:
            yield _concat_occurrences(buffer)
            buffer, size = [], 0
    if size:
        yield _concat_occurrences(buffer)


def _concat_occurrences(parts: list[Sightings]) -> Sightings:
    return Sightings(*map(np.concatenate, zip(*parts)))


def _with_signed_keys(occurrences: Sightings) -> Sightings:
    return occurrences._replace(key=occurrences.key.view(np.int64))
