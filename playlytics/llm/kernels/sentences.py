"""Sentence-level features and a multiple-instance noisy-OR model that treats texts as bags of sentences."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlytics.kernels.arrays import flatten_lists, to_lists
from playlytics.llm.kernels.hashing import run_start_mask
from playlytics.llm.kernels.texts import NOT_ALPHANUMERIC, Words, to_struct_array

SENTENCE_ENDS = ".!?\n"
STEM_LENGTHS = range(4, 9)

# Latin-1, general and CJK punctuation (spaces, quotes, dashes), treated as word separators like their ASCII equivalents.
_UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

# Rprop step size: the growth factor while the gradient keeps its sign, the shrink factor when it flips, and the bounds.
_GROWTH = 1.2
_SHRINKAGE = 0.5
_LARGEST_STEP = 0.5
_SMALLEST_STEP = 1e-6
_PATIENCE = 25


class Sentences:
    """The sentences containing at least one word, indexed across all texts, and the terms of their words.

    A word's terms are the lowercased word and its prefix stems of several lengths. ``places`` has one row of
    indices into ``terms`` per distinct word; ``codes`` maps each word to its row and ``of_word`` to its sentence.
    ``owners`` maps each sentence to its text, and ``numbers`` counts the preceding sentence terminators in that text.
    """

    def __init__(self, texts: pa.Array) -> None:
        words = Words(
            pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "),
            NOT_ALPHANUMERIC,
        )
        vocabulary, self.codes = words.encoded()
        stems = pa.concat_arrays(
            [pc.utf8_slice_codeunits(vocabulary, 0, length) for length in STEM_LENGTHS]
        )
        stems = stems.dictionary_encode()
        self.terms = pa.concat_arrays(
            [vocabulary, pc.binary_join_element_wise(stems.dictionary, "-", "")]
        )
        stem_indices = np.asarray(stems.indices).reshape(
            len(STEM_LENGTHS), len(vocabulary)
        ) + len(vocabulary)
        self.places = np.column_stack([np.arange(len(vocabulary)), *stem_indices])

        ends = words.find(SENTENCE_ENDS)
        word_counts = np.diff(np.searchsorted(words.starts, ends), prepend=0)
        non_empty = np.flatnonzero(word_counts)
        self.of_word = np.repeat(np.arange(len(non_empty)), word_counts[non_empty])
        self.owners = np.searchsorted(words.offsets, ends[non_empty], side="right") - 1
        self.numbers = non_empty - np.searchsorted(ends, words.offsets)[self.owners]


def distinct_terms(texts: pa.Array) -> pa.ListArray:
    """Return the distinct terms of each text."""
    sentences = Sentences(texts)
    text_word_pairs = _sorted_unique(
        sentences.owners[sentences.of_word] << 32 | sentences.codes
    )
    text_term_pairs = _sorted_unique(
        (text_word_pairs >> 32 << 32)[:, None]
        | sentences.places[text_word_pairs & 0xFFFFFFFF]
    )
    return to_lists(
        text_term_pairs >> 32,
        sentences.terms.take(text_term_pairs & 0xFFFFFFFF),
        len(texts),
    )


def bags(cues: list[str], texts: pa.Array) -> pa.StructArray:
    """Return each text's sentence count, and the ``sentence`` number and ``cue`` index of every cue match."""
    sentences = Sentences(texts)
    sentence_indices, cue_indices = _find_cues(sentences, cues)
    text_indices = sentences.owners[sentence_indices]
    return to_struct_array(
        size=np.bincount(sentences.owners, minlength=len(texts)),
        sentence=to_lists(
            text_indices, sentences.numbers[sentence_indices], len(texts)
        ),
        cue=to_lists(text_indices, cue_indices, len(texts)),
    )


def assess(
    weights: dict[str, float], bias: float, threshold: float, texts: pa.Array
) -> pa.StructArray:
    """Return each text's noisy-OR ``score``, and the ``number`` and ``score`` of sentences at or above ``threshold``."""
    sentences = Sentences(texts)
    sentence_indices, cue_indices = _find_cues(sentences, list(weights))
    logits = bias + np.bincount(
        sentence_indices,
        np.array(list(weights.values()))[cue_indices],
        len(sentences.owners),
    )
    hazards = np.logaddexp(0, logits)
    scores = -np.expm1(-hazards)
    flagged = np.flatnonzero(scores >= threshold)
    flagged_sentences = to_struct_array(
        number=sentences.numbers[flagged].astype(np.int32), score=scores[flagged]
    )
    return to_struct_array(
        score=0.0 - np.expm1(-np.bincount(sentences.owners, hazards, len(texts))),
        sentences=to_lists(sentences.owners[flagged], flagged_sentences, len(texts)),
    )


def fit_noisy_or(
    examples: pa.Table,
    penalties: np.ndarray,
    is_prior_eligible: np.ndarray,
    tolerance: float = 1e-5,
) -> tuple[np.ndarray, float]:
    """Fit non-negative cue weights and a bias to the ``label`` of each bag.

    A bag is non-toxic only if all its sentences are. ``penalties`` holds the L1 penalty for each
    weight, which alone would select just enough cues to cover the toxic bags. To offset this, a cue in
    ``is_prior_eligible`` gets one toxic pseudo-sentence as a prior, provided its credit totals at least
    one when each toxic bag is split among its cues. This excludes the many rare words of one heavily
    duplicated text. One toxic and one non-toxic pseudo-sentence without cues keep the bias finite.
    Each bag's ``share`` is its sample weight throughout.

    Optimizes with resilient propagation (Rprop, Riedmiller and Braun) until the loss stops improving.
    """
    is_toxic = np.asarray(examples["label"]) == 1
    cue_indices = flatten_lists(examples["cue"])
    bag_indices = np.repeat(
        np.arange(len(examples)), np.asarray(pc.list_value_length(examples["cue"]))
    )
    is_sentence_start = run_start_mask(bag_indices) | run_start_mask(
        flatten_lists(examples["sentence"])
    )
    sentence_indices = np.cumsum(is_sentence_start) - 1
    sentence_to_bag = bag_indices[is_sentence_start]
    no_cue_counts = np.asarray(examples["size"]) - np.bincount(
        sentence_to_bag, minlength=len(examples)
    )
    sample_weights = np.asarray(examples["share"])
    cue_credits = (sample_weights * is_toxic)[bag_indices] / np.bincount(bag_indices)[
        bag_indices
    ]
    has_prior = is_prior_eligible & (
        np.bincount(cue_indices, cue_credits, len(penalties)) >= 1
    )

    def loss_and_gradient(weights: np.ndarray, bias: float) -> tuple[float, np.ndarray]:
        hazards = np.logaddexp(
            0,
            bias
            + np.bincount(sentence_indices, weights[cue_indices], len(sentence_to_bag)),
        )
        base_hazard = np.logaddexp(0, bias)
        bag_hazards = (
            np.bincount(sentence_to_bag, hazards, len(examples))
            + no_cue_counts * base_hazard
        )
        bag_probs = -np.expm1(-bag_hazards)
        loss = (
            sample_weights @ np.where(is_toxic, -np.log(bag_probs), bag_hazards)
            + penalties @ weights
            + 2 * base_hazard
            - bias
        )
        grad_bag_hazards = sample_weights * (1 - is_toxic / bag_probs)
        grad_logits = grad_bag_hazards[sentence_to_bag] * -np.expm1(-hazards)
        grad_bias = (
            grad_logits.sum()
            + (grad_bag_hazards @ no_cue_counts + 2) * -np.expm1(-base_hazard)
            - 1
        )
        prior_losses = has_prior * np.logaddexp(0, -bias - weights)
        grad_weights = (
            np.bincount(cue_indices, grad_logits[sentence_indices], len(weights))
            + penalties
            + np.expm1(-prior_losses)
        )
        return loss + prior_losses.sum(), np.append(
            grad_weights, grad_bias + np.expm1(-prior_losses).sum()
        )

    toxic_rate = (sample_weights @ is_toxic + 1) / (
        sample_weights @ np.asarray(examples["size"]) + 1
    )
    params = np.append(np.zeros(len(penalties)), np.log(toxic_rate))
    step_sizes = np.full(len(params), _LARGEST_STEP / 10)
    prev_signs = np.zeros(len(params))
    best_losses = [np.inf] * _PATIENCE
    while True:
        loss, gradient = loss_and_gradient(params[:-1], params[-1])
        best_losses.append(min(best_losses[-1], loss))
        if best_losses[-_PATIENCE] - best_losses[-1] <= tolerance * best_losses[-1]:
            return params[:-1], float(params[-1])
        sign_agreement = np.sign(gradient) * prev_signs
        step_sizes *= np.select(
            [sign_agreement > 0, sign_agreement < 0], [_GROWTH, _SHRINKAGE], 1
        )
        step_sizes = step_sizes.clip(_SMALLEST_STEP, _LARGEST_STEP)
        prev_signs = np.sign(gradient) * (sign_agreement >= 0)
        params -= step_sizes * prev_signs
        params[:-1] = np.maximum(params[:-1], 0)


def _find_cues(sentences: Sentences, cues: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (sentence index, cue index) matches, sorted by sentence."""
    term_to_cue = np.asarray(
        pc.index_in(sentences.terms, pa.array(cues, pa.string())).fill_null(-1)
    )
    cue_indices = term_to_cue[sentences.places]
    matched_words = np.flatnonzero((cue_indices >= 0).any(axis=1)[sentences.codes])
    cue_indices = cue_indices[sentences.codes[matched_words]]
    pairs = _sorted_unique(
        (sentences.of_word[matched_words, None] << 32 | cue_indices)[cue_indices >= 0]
    )
    return pairs >> 32, pairs & 0xFFFFFFFF


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values, axis=None)
    return sorted_values[run_start_mask(sorted_values)]
