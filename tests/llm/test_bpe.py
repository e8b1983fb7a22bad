"""Tests for the backtracking BPE encoder against the reference ``tokenizers`` library."""

import os
import random
import struct
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playlytics.llm.bpe import BpeCodec
from playlytics.llm.queries import TOKENIZER_FILE, table, load_tokenizer
from tests.llm.corpora import make_documents


@pytest.fixture(scope="module")
def folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def codec(spark, folder):
    return load_tokenizer(spark, folder)


def test_encode_and_decode_match_reference_tokenizer(spark, sample, folder, codec):
    rng = random.Random(0)
    latin_chars = [chr(code) for code in range(0x180)]
    fragments = [
        "'s",
        "'LL",
        "''t",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "</w>",
        "é",
        "ΟΔΟΣ",
        "İ",
    ]
    fragments += [
        " ",
        "\xa0",
        " ",
        "\x1c",
        "12",
        "½",
        "音楽",
        "🎵",
        "the",
        "aaa",
        "!!",
        "...",
        "\U00010d50",
        "﻿",
    ]
    texts = [
        None,
        "",
        " \n",
        "a" * 50_001,
        "ab" * 20_000 + "!" * 3000,
        "".join(rng.choices("etaoinsh", k=50_000)),
    ]
    texts += [
        "".join(rng.choices(alphabet, k=12))
        for alphabet in (latin_chars, fragments)
        for _ in range(1500)
    ]
    texts += [" ".join(f"a{chr(code)}B {chr(code) * 2}" for code in range(0x3000))]
    texts += [row.text for row in table(spark, sample, "documents").take(100)]

    encoded = make_documents(spark, enumerate(texts)).withColumn(
        "packed", codec.encode_packed()
    )
    result_columns = (
        codec.encode(),
        "packed",
        codec.decode("packed"),
        codec.round_trip(),
    )
    actual = sorted(encoded.select("doc_id", *result_columns).collect())
    reference = Tokenizer.from_file(str(folder / TOKENIZER_FILE))
    for (_, ids, packed, decoded, round_trip), text in zip(actual, texts, strict=True):
        assert round_trip == (packed, decoded)
        assert ids == reference.encode(text or "", add_special_tokens=False).ids
        assert packed == struct.pack(f"<{len(ids)}I", *ids)
        assert decoded == reference.decode(ids, skip_special_tokens=False)


def test_null_and_unknown_ids_decode_to_empty_string(spark, codec):
    packed_ids = F.lit(struct.pack("<4I", 2**32 - 1, 0, 49_408, 256))
    assert spark.range(1).select(
        codec.decode(F.lit(None)), codec.decode(packed_ids)
    ).first() == ("", "! !</w>")


def test_rejects_unsupported_tokenizer(spark, folder):
    with pytest.raises(ValueError, match="marked ends"):
        BpeCodec.load(spark, folder / "byte_bpe_50k.json")
