"""Column expressions that encode and decode text with a pretrained byte-pair encoding (BPE) tokenizer."""

import json
import re
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from playlytics.llm.common import limit_arrow_batches, apply_text_kernel
from playlytics.llm.kernels import tokens
from playlytics.llm.kernels.backtracking import WORD_END, build_tables
from playlytics.llm.kernels.texts import SLICE_BYTES, apply_in_slices

# Words are looked up once per slice, so larger slices mean fewer lookups.
_ENCODING_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class BpeCodec:
    """A tokenizer broadcast to the executors. Its size scales with the vocabulary, and it requires no shuffle."""

    _shared: Broadcast
    _token_texts: pa.StringArray

    @classmethod
    def load(cls, spark: SparkSession, path: str | Path) -> "BpeCodec":
        """Load a ``tokenizers`` file that defines byte-level BPE on lowercased words with an end-of-word suffix.

        Raises ``ValueError`` for any other kind of tokenizer.
        """
        limit_arrow_batches(spark)
        config_json = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(config_json)
        config = json.loads(config_json)
        word_pattern = _word_pattern(config)
        model = config["model"]
        symbols = _byte_tokens(model["vocab"], model["end_of_word_suffix"])
        merges = [
            tuple(model["vocab"][token] for token in (*pair, "".join(pair)))
            for pair in model["merges"]
        ]
        if any(
            prev_id >= next_id
            for prev_id, next_id in pairwise(
                [max(symbols), *[merge[2] for merge in merges]]
            )
        ):
            raise ValueError("The tokenizer's ids must follow the order of its merges")

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        splitter = SimpleNamespace(
            word=word_pattern,
            specials="|".join(
                map(re.escape, sorted(special_tokens, key=len, reverse=True))
            )
            or " ",
            normalizer=tokenizer.normalizer,
            pre_tokenizer=tokenizer.pre_tokenizer[0],
        )
        packed_specials = {
            token.encode(): token_id.to_bytes(4, "little")
            for token, token_id in special_tokens.items()
        }
        broadcast = spark.sparkContext.broadcast(
            (splitter, build_tables(symbols, merges), packed_specials, {})
        )
        return cls(
            broadcast,
            pa.array(
                [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
            ),
        )

    def encode(self, text: Column | str = "text") -> Column:
        """Encode the full text as an array of token ids, matching ``tokenizers`` without adding special tokens.

        Null or blank text yields an empty array. A special token's string in the text is encoded as that token.
        """
        kernel = partial(tokens.encode_as_lists, self._shared)
        return apply_text_kernel(
            kernel, "array<int>", text, slice_bytes=_ENCODING_SLICE_BYTES
        )

    def encode_packed(self, text: Column | str = "text") -> Column:
        """Return the same ids as ``encode``, packed as little-endian uint32, the format used for training."""
        return apply_text_kernel(
            partial(tokens.encode, self._shared),
            "binary",
            text,
            slice_bytes=_ENCODING_SLICE_BYTES,
        )

    def decode(self, packed_ids: Column | str) -> Column:
        """Decode packed ids as ``tokenizers`` does, joining all tokens, including special ones, with spaces.

        Null decodes to an empty string, and out-of-vocabulary ids are skipped.
        """
        kernel = apply_in_slices(partial(tokens.decode, self._token_texts), SLICE_BYTES)
        return F.arrow_udf(kernel, "string")(F.coalesce(packed_ids, F.lit(b"")))

    def round_trip(self, text: Column | str = "text") -> Column:
        """Return a struct of the packed ``token_ids`` and the text ``decoded`` from them.

        Uses one Python worker per task, whereas selecting both ``encode_packed`` and ``decode`` uses two.
        """
        kernel = partial(tokens.round_trip, self._shared, self._token_texts)
        return apply_text_kernel(
            kernel,
            "token_ids binary, decoded string",
            text,
            slice_bytes=_ENCODING_SLICE_BYTES,
        )


def _word_pattern(config: dict) -> str:
    """Validate that the tokenizer is supported and return its pre-tokenization regex."""
    match config:
        case {
            "normalizer": {
                "normalizers": [
                    {"type": "NFC"},
                    {"pattern": {"Regex": r"\s+"}},
                    {"type": "Lowercase"},
                ]
            },
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "type": "Split",
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
            "model": {
                "type": "BPE",
                "end_of_word_suffix": str(),
                "dropout": None,
                "ignore_merges": False,
            },
            "decoder": None,
        } if not any(
            token["normalized"] or token["single_word"]
            for token in config["added_tokens"]
        ):
            return pattern
    raise ValueError(
        "The tokenizer must be byte-level BPE on lower-cased words with marked ends, without a decoder"
    )


def _byte_tokens(vocab: dict[str, int], word_suffix: str) -> dict[int, str]:
    """Map single-byte token ids to symbols. In ``vocab``, printable bytes are literal and the rest run from U+0100."""
    alphabet = sorted(ByteLevel.alphabet())
    printable = [ord(char) for char in alphabet if ord(char) < 256]
    char_byte_pairs = zip(
        alphabet, printable + [byte for byte in range(256) if byte not in printable]
    )
    variants = ("", 0), (word_suffix, WORD_END)
    return {
        vocab[char + suffix]: chr(byte + offset)
        for char, byte in char_byte_pairs
        for suffix, offset in variants
    }
