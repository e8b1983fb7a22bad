"""Test the string algorithm kernels against naive reference implementations."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as some

from playlytics.llm.kernels import sightings
from playlytics.llm.kernels.alignment import within_edit_distance
from playlytics.llm.kernels.fm_index import PADDING, FmIndex, suffix_array
from playlytics.llm.kernels.order_minhash import signatures
from playlytics.llm.kernels.texts import Words, slice_by_bytes
from tests.llm.corpora import edit_distance, apply_random_edits, random_words

deterministic_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)
symbols = some.integers(1, 3)


@deterministic_settings
@given(
    some.text("abc", max_size=16), some.text("abc", max_size=16), some.integers(0, 12)
)
def test_banded_edit_distance_matches_full_matrix(first, second, limit):
    assert within_edit_distance(first, second, limit) == (
        edit_distance(first, second) <= limit
    )


def test_edit_distance_band_widens_for_long_sequences():
    rng = random.Random(0)
    first = rng.choices(range(50), k=1100)
    second = apply_random_edits(rng, first, 900, range(50))
    distance = edit_distance(first, second)
    assert distance > 560
    assert within_edit_distance(first, second, distance) and not within_edit_distance(
        first, second, distance - 1
    )


@deterministic_settings
@given(
    some.lists(symbols, max_size=150),
    some.lists(some.lists(symbols, min_size=1, max_size=4)),
)
def test_fm_index_finds_all_occurrences(text, phrases):
    text = [1, 2, 3, *text, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    padded = np.array(
        [phrase + [PADDING] * (4 - len(phrase)) for phrase in phrases], np.int32
    ).reshape(-1, 4)
    matches = zip(*FmIndex(np.array(text, np.int32), sampling=5).occurrences(padded))
    assert sorted(matches) == [
        (phrase_index, start)
        for phrase_index, phrase in enumerate(phrases)
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]


@deterministic_settings
@given(some.lists(some.text("aé\0 \n\t\xa0", max_size=12), min_size=1, max_size=5))
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = Words(pa.array(["skipped", *texts])[1:])
    expected = [text.encode().split() for text in texts]
    vocabulary, codes = words.encoded()
    assert words.counts.tolist() == list(map(len, expected))
    assert vocabulary.take(codes).to_pylist() == [
        word.decode() for text in expected for word in text
    ]
    assert (
        len(set(zip(codes, words.hashes())))
        == len(set(words.hashes()))
        == len(vocabulary)
    )


def test_slice_by_bytes_covers_all_rows_without_splitting_texts():
    assert slice_by_bytes(pa.array(["aaa", "bb", "c" * 20, "", "d"]), 4) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_order_minhash_signatures_are_sensitive_to_word_order():
    words = random_words(random.Random(1), 2000)
    variants = words, [*words[:-1], "changed"], words[1000:] + words[:1000]
    original, edited, swapped = np.array(
        signatures(5, 200, 4, pa.array(map(" ".join, variants))).to_pylist()
    )
    assert (original == edited).mean() > 0.95
    assert (original == swapped).mean() < 0.25


def test_key_occurrences_match_across_blocks_and_hot_key_is_spread_across_buckets(
    monkeypatch,
):
    monkeypatch.setattr(sightings, "BLOCK_SIGHTINGS", 40)
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 300, np.uint64)[
        rng.integers(0, 300, 1500) * (rng.random(1500) < 0.6)
    ]
    owners = rng.integers(-200, 200, len(keys))
    table = pa.table(
        {
            "key": keys,
            "owner": owners,
            "detail": np.arange(1500, dtype=np.int32),
            "text": [""] * 1500,
        }
    )

    def extract_occurrences(batch):
        return sightings.Sightings(*map(np.asarray, batch.columns[:3]))

    packed = pa.Table.from_batches(
        sightings.make_bucket_packer(extract_occurrences, 16, 1, 0)(
            iter(table.to_batches(50))
        )
    )
    buckets = [
        packed.filter(np.asarray(packed["bucket"]) == bucket) for bucket in range(16)
    ]
    pairs = pa.Table.from_batches(
        matches
        for bucket in buckets
        for matches in sightings.match(iter(bucket.to_batches(3)))
    )
    assert set(pairs["detail"].to_pylist()) == {
        n for n in range(1500) if owners[n] > owners[keys == keys[n]].min()
    }
    later = np.asarray(pairs["detail"])
    earlier = np.asarray(pairs["earlier_detail"])
    assert (keys[later] == keys[earlier]).all() and (
        owners[later] > owners[earlier]
    ).all()
    assert max(sum(map(len, bucket["key"].to_pylist())) for bucket in buckets) < 300
