"""Byte-pair encoding of one word in linear time.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own
text (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). The encoder therefore greedily
takes the longest token compatible with the previous one, and backtracks when there is none.
"""

import math
from collections.abc import Iterable, Iterator
from types import SimpleNamespace

import ahocorasick

# A symbol is a character whose code point is the byte value, plus this offset if the byte ends a word.
WORD_END = 256


def build_tables(
    symbols: dict[int, str], merges: Iterable[tuple[int, int, int]]
) -> SimpleNamespace:
    """Build the encoder's lookup tables as plain data that can be broadcast.

    ``symbols`` holds the single-symbol tokens. Each merge is a (left, right, merged) triple, where the merged
    id must exceed all previous ids. The cache of ``compatible`` pairs is populated lazily during encoding.
    """
    tables = SimpleNamespace(merged={}, parts={}, compatible={})
    id_to_text = dict(symbols)
    for left, right, token in merges:
        # Skip unreachable merges, which an earlier merge always preempts.
        if (
            left in id_to_text
            and right in id_to_text
            and _is_valid_token_pair(tables, left, right)
        ):
            tables.merged[left, right], tables.parts[token] = token, (left, right)
            id_to_text[token] = id_to_text[left] + id_to_text[right]

    # In the reversed word, the first match ending at a position is the longest token starting there in the original.
    tables.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for token, text in reversed(id_to_text.items()):
        tables.automaton.add_word(text[::-1], token)
    tables.automaton.make_automaton()
    vocab = {text: token for token, text in id_to_text.items()}
    tables.lengths = [
        len(id_to_text.get(token, "")) for token in range(max(id_to_text) + 1)
    ]
    tables.shorter = [
        next(_prefix_tokens(id_to_text.get(token, ""), vocab), None)
        for token in range(len(tables.lengths))
    ]
    return tables


def encode_word(tables: SimpleNamespace, word: bytes) -> list[int]:
    """Encode one word as token ids. Positions count back from its last symbol, and failed ones are never revisited."""
    reversed_word = chr(word[-1] + WORD_END) + word[-2::-1].decode("latin-1")
    longest_match = dict(reversed(list(tables.automaton.iter(reversed_word))))
    lengths = tables.lengths
    longest_prefix = tables.shorter
    pair_cache = tables.compatible
    tokens = []
    failed_positions = set()
    position = len(word) - 1
    token = longest_match[position]
    while True:
        is_valid = position - lengths[token] not in failed_positions
        if is_valid and tokens:
            pair_key = tokens[-1] * len(lengths) + token
            if (is_valid := pair_cache.get(pair_key)) is None:
                is_valid = pair_cache[pair_key] = _is_valid_token_pair(
                    tables, tokens[-1], token
                )
        if is_valid:
            tokens.append(token)
            position -= lengths[token]
            if position < 0:
                return tokens
            token = longest_match[position]
        elif (token := longest_prefix[token]) is None:
            failed_positions.add(position)
            token = tokens.pop()
            position += lengths[token]


def _is_valid_token_pair(tables: SimpleNamespace, left: int, right: int) -> bool:
    """Check that no merge crosses the boundary between two tokens by undoing their merges in reverse order."""
    merged = tables.merged
    parts = tables.parts
    rank_limit = math.inf
    while merged.get((left, right), rank_limit) >= rank_limit:
        if max(left, right) not in parts:
            return True
        if left > right:
            rank_limit, left = left, parts[left][1]
        else:
            # When two merges have equal rank, the leftmost is applied first.
            rank_limit, right = right + 1, parts[right][0]
    return False


def _prefix_tokens(text: str, vocab: dict[str, int]) -> Iterator[int]:
    """Yield the tokens that are proper prefixes of ``text``, longest first."""
    return (
        vocab[text[:size]]
        for size in range(len(text) - 1, 0, -1)
        if text[:size] in vocab
    )
