"""Split Arrow text columns into size-bounded slices and into words, without creating a Python object per word."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlytics.llm.kernels.hashing import counts_to_offsets, concat_ranges, span_hashes

# Intermediate arrays take about 20 times the slice size and are fastest when they fit in the CPU cache.
SLICE_BYTES = 1 << 19

WHITE_SPACE = b"\t\n\v\f\r "
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return row slices of about ``max_bytes``. Texts are never split, so a slice may overshoot by less than one text."""
    starts = counts_to_offsets(np.asarray(pc.binary_length(texts)))[:-1]
    split_points = np.flatnonzero(np.diff(starts // max_bytes)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def apply_in_slices(
    function: Callable[..., pa.Array], max_bytes: int
) -> Callable[..., pa.Array]:
    """Wrap a ``function`` of text columns so that it processes a batch one slice at a time."""

    def apply(*columns: pa.Array) -> pa.Array:
        row_slices = slice_by_bytes(columns[0], max_bytes)
        return pa.concat_arrays(
            [
                function(*[column[row_slice] for column in columns])
                for row_slice in row_slices
            ]
        )

    return apply


def sliced_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Yield slices of each batch, split by the byte size of a text column."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column]):
            yield batch[row_slice]


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class Words:
    """The words of a text column, indexed across all texts. The words of text ``i`` are ``bounds[i]:bounds[i + 1]``.

    ``utf8`` holds the concatenated texts, each starting at its entry in ``offsets`` and terminated by a
    newline. ``starts`` and ``ends`` give each word's byte range in that buffer.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE) -> None:
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "\n", "")
        self.offsets = counts_to_offsets(np.asarray(pc.binary_length(terminated)))
        self.utf8 = terminated.buffers()[2].to_pybytes()[: self.offsets[-1]]
        self._separators = separators
        is_word_byte = np.frombuffer(
            self.utf8.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        word_boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def find(self, characters: str) -> np.ndarray:
        """Return the byte offsets in ``utf8`` of all occurrences of the given ASCII characters."""
        mask = self.utf8.translate(
            bytes(chr(byte) in characters for byte in range(256))
        )
        return np.flatnonzero(np.frombuffer(mask, bool))

    def hashes(self) -> np.ndarray:
        """Return a hash of each word."""
        return span_hashes(np.frombuffer(self.utf8, np.uint8), self.starts, self.ends)

    def encoded(self) -> tuple[pa.StringArray, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        offsets = counts_to_offsets(self.ends - self.starts).astype(np.int32)
        word_bytes = self.utf8.translate(None, self._separators)
        words = pa.StringArray.from_buffers(
            len(self.starts), pa.py_buffer(offsets), pa.py_buffer(word_bytes)
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary, np.asarray(encoded.indices)

    def windows(
        self, size: int, at_least: int = 0, hashes: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all sliding windows of ``size`` words within each text, and the window count per text.

        With ``at_least=1``, a shorter text counts as one window. Pass precomputed word ``hashes`` to avoid rehashing.
        """
        counts = np.maximum(self.counts - size + 1, at_least)
        starts = concat_ranges(self.bounds[:-1], counts)
        ends = starts + np.repeat(np.minimum(self.counts, size), counts)
        return (
            span_hashes(self.hashes() if hashes is None else hashes, starts, ends),
            counts,
        )
