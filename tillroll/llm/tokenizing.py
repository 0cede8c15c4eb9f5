"""Encode whole texts to token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
from collections.abc import Callable

import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillroll.llm.bpe import SPLIT_PATTERN, split_words
from tillroll.llm.token_ids import encode_pieces, serialize_ids

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from 256 up.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def make_text_encoder(spark: SparkSession, path: str) -> Callable[[pa.Array], pa.Array]:
    """Build an executor-side function that encodes texts to serialized ids. Nulls yield no ids.

    Padding and truncation are disabled, and special-token strings are treated as ordinary text. A
    plain byte-level BPE never merges across words, so in that case only distinct words are encoded,
    using ``tiktoken`` with the file's vocabulary. This gives the same ids many times faster.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tiktoken_encoding = _to_tiktoken_encoding(json.loads(tokenizer.to_str()))
    tokenizer_bc = spark.sparkContext.broadcast(tiktoken_encoding or tokenizer)

    def encode_full_texts(texts: pa.Array) -> pa.Array:
        tokenizer_bc.value.encode_special_tokens = True
        encode = tokenizer_bc.value.encode
        return serialize_ids(
            encode(text.as_py() or "", add_special_tokens=False).ids for text in texts
        )

    def encode_words(words: pa.Array) -> pa.Array:
        return serialize_ids(
            map(
                tokenizer_bc.value.encode_ordinary, words.to_numpy(zero_copy_only=False)
            )
        )

    if tiktoken_encoding is None:
        return encode_full_texts
    return lambda texts: encode_pieces(split_words(texts), encode_words)


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE with ids in merge order to ``tiktoken``, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_bpe = (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and config["normalizer"] is None
        and pre_tokenizer["use_regex"]
        and not (pre_tokenizer["add_prefix_space"] or model["dropout"])
        and all(added_token["special"] for added_token in config["added_tokens"])
        and all(
            model["vocab"].get(a + b) == rank
            for rank, (a, b) in enumerate(model["merges"], 256)
        )
    )
    if not is_plain_bpe:
        return None
    byte_decoder = dict(
        enumerate(sorted(set(range(256)).difference(_VISIBLE_BYTES)), 256)
    )
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if rank < 256 + len(model["merges"])
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
