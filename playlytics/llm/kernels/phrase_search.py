"""FM-index search for a block of test phrases in one shard of training texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from playlytics.kernels.arrays import to_lists
from playlytics.llm.kernels.fm_index import PADDING, FmIndex
from playlytics.llm.kernels.texts import NOT_ALPHANUMERIC, Words, to_struct_array

# Symbol ids: the end-of-shard sentinel, the separator between texts, then the word ids.
_END, _BORDER, _FIRST_WORD = 0, 1, 2
_UNKNOWN_WORD_ID = -2


def encode_phrases(phrases: pa.Table) -> tuple[pa.Array, np.ndarray, pa.ListArray]:
    """Return the phrases' vocabulary, their ``words`` as padded rows of vocabulary indices, and their ``items``."""
    words = phrases["words"].combine_chunks()
    encoded = words.flatten().dictionary_encode()
    lengths = np.asarray(words.value_lengths())
    word_ids = np.full((len(words), lengths.max(initial=1)), PADDING, np.int32)
    word_ids[np.arange(word_ids.shape[1]) < lengths[:, None]] = encoded.indices
    return encoded.dictionary, word_ids, phrases["items"].combine_chunks()


def search_shard(block: Broadcast, texts: pa.Array) -> pa.StructArray:
    """Return each text's word count, match start and end offsets, and the items of the matched phrases."""
    vocabulary, phrases, items = block.value
    words = Words(pc.ascii_lower(texts), NOT_ALPHANUMERIC)
    (shard_vocabulary, codes), text_indices = words.encoded(), words.owners()
    word_positions = np.arange(len(codes)) + text_indices
    symbols = np.full(len(codes) + len(texts) + 1, _BORDER, np.int32)
    symbols[word_positions], symbols[-1] = codes + _FIRST_WORD, _END

    shard_word_ids = pc.add(
        pc.index_in(vocabulary, shard_vocabulary), _FIRST_WORD
    ).fill_null(_UNKNOWN_WORD_ID)
    patterns = np.append(shard_word_ids, PADDING).astype(np.int32)[phrases]
    candidates = np.flatnonzero((patterns != _UNKNOWN_WORD_ID).all(axis=1))
    matched_candidates, match_positions = FmIndex(symbols).occurrences(
        patterns[candidates]
    )

    order = np.argsort(match_positions)
    match_phrases = candidates[matched_candidates[order]]
    start_words = np.searchsorted(word_positions, match_positions[order])
    match_texts = text_indices[start_words]
    end_words = start_words + (phrases[match_phrases] != PADDING).sum(axis=1)

    def group_offsets_by_text(
        word_offsets: np.ndarray, byte_offsets: np.ndarray
    ) -> pa.ListArray:
        return to_lists(
            match_texts,
            to_struct_array(
                word=word_offsets - words.bounds[match_texts],
                byte=byte_offsets - words.offsets[match_texts],
            ),
            len(texts),
        )

    text_phrase_pairs = np.unique(match_texts << 32 | match_phrases)
    return to_struct_array(
        n_words=words.counts,
        starts=group_offsets_by_text(start_words, words.starts[start_words]),
        ends=group_offsets_by_text(end_words, words.ends[end_words - 1]),
        items=to_lists(
            text_phrase_pairs >> 32,
            items.take(text_phrase_pairs & 0xFFFFFFFF),
            len(texts),
        ),
    )
