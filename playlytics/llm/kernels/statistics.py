"""Text quality features and their class-conditional Gaussian densities."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from playlytics.llm.kernels.hashing import counts_to_offsets, run_start_mask
from playlytics.llm.kernels.texts import Words, to_list_array

_PUNCTUATION = ".,;:'\"()-?"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    _PUNCTUATION,
    "".join(
        character for character in string.punctuation if character not in _PUNCTUATION
    ),
)
_SHORT_WORD_BYTES = 3

# Smooth repetition ratios as if each text had this many extra unique words, since short texts repeat a few by chance.
_REPEAT_WINDOW_WORDS = 30


def compute_text_statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature row for each text and a mask of the texts that contain at least one word.

    The features are log word count and log mean word length; the byte ratios of uppercase letters,
    punctuation and other symbols; and the ratios of short words, consecutively repeated words,
    repeated words and repeated trigrams. Ratios use the arcsine square root transform, which
    stabilizes their variance and stays finite at 0 and 1.
    """
    words = Words(texts)
    text_indices = words.owners()
    lengths = words.ends - words.starts
    hashes = words.hashes()

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts))

    word_counts = np.maximum(words.counts, 1)
    byte_counts = np.maximum(sum_by_text(lengths), 1)
    ratios = [
        *[
            np.diff(np.searchsorted(words.find(char_class), words.offsets))
            / byte_counts
            for char_class in _CHARACTER_CLASSES
        ],
        sum_by_text(lengths <= _SHORT_WORD_BYTES) / word_counts,
        sum_by_text(~(run_start_mask(hashes) | run_start_mask(text_indices)))
        / (word_counts + _REPEAT_WINDOW_WORDS),
        _count_repeats(hashes, words.counts) / (word_counts + _REPEAT_WINDOW_WORDS),
        _count_repeats(*words.windows(3, hashes=hashes))
        / (word_counts + _REPEAT_WINDOW_WORDS),
    ]
    return (
        np.column_stack(
            [
                np.log(word_counts),
                np.log(byte_counts / word_counts),
                *np.arcsin(np.sqrt(ratios)),
            ]
        ),
        words.counts > 0,
    )


def statistic_lists(texts: pa.Array) -> pa.ListArray:
    """Return each text's features as a list, which is empty if the text has no words."""
    features, has_words = compute_text_statistics(texts)
    return to_list_array(
        counts_to_offsets(has_words) * features.shape[1], features[has_words].ravel()
    )


@dataclass(frozen=True)
class ClassDensity:
    """A class's prior and Gaussian distribution, with the covariance stored as a Cholesky factor."""

    prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)``, up to a constant shared by all classes."""
        mahalanobis = np.square(
            np.linalg.solve(self.cholesky, (features - self.mean).T)
        ).sum(axis=0)
        return (
            np.log(self.prior) - np.log(np.diag(self.cholesky)).sum() - mahalanobis / 2
        )


def posteriors(good: ClassDensity, bad: ClassDensity, texts: pa.Array) -> pa.Array:
    """Return each text's posterior probability of the ``good`` class, or 0 if it has no words."""
    features, has_words = compute_text_statistics(texts)
    return pa.array(
        has_words
        * np.exp(
            -np.logaddexp(0, bad.log_density(features) - good.log_density(features))
        )
    )


def _count_repeats(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    index_bits = max(len(counts).bit_length(), 1)
    text_indices = np.repeat(np.arange(len(counts)), counts)
    return np.bincount(
        text_indices,
        ~run_start_mask(
            np.sort(
                text_indices.view(np.uint64) << 64 - index_bits | hashes >> index_bits
            )
        ),
        len(counts),
    )
