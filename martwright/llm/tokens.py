"""Encode full texts as token ids using the vocabulary in a ``tokenizers`` JSON file."""

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# The pattern that the byte-level pre-tokenizer uses to split text before BPE merges.
BYTE_LEVEL_PATTERN = (
    r"(?:'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
VERY_LONG_RUN = r"\S{1000}|[\s\pZ\x0B\x85]{1000}"


def build_shared_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[pa.Array], list[np.ndarray]]:
    """Return a function that tasks can call to encode each text as token ids.

    The tokenizer is loaded on the driver and broadcast, so executors do not need the file. Encoding adds no special
    tokens and does not truncate or pad. A plain byte-level BPE uses ``tiktoken``, which produces the same ids
    several times faster. Texts with a very long word or whitespace run fall back to ``tokenizers``, because the
    ``tiktoken`` regex engine is slow or fails on them.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    broadcast_tiktoken = spark.sparkContext.broadcast(
        _to_tiktoken_encoding(json.loads(tokenizer.to_str()))
    )

    def encode(texts: pa.Array) -> list[np.ndarray]:
        long_run_mask = pc.match_substring_regex(texts, VERY_LONG_RUN).to_pylist()
        return [
            (
                np.array(
                    broadcast_tokenizer.value.encode(
                        text, add_special_tokens=False
                    ).ids,
                    np.uint32,
                )
                if has_long_run or broadcast_tiktoken.value is None
                else broadcast_tiktoken.value.encode_to_numpy(
                    text, allowed_special="all"
                )
            )
            for text, has_long_run in zip(texts.to_pylist(), long_run_mask)
        ]

    return encode


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a byte-level BPE with ids in merge order to a ``tiktoken`` encoding; otherwise return ``None``."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        model["type"] == "BPE"
        and config["normalizer"] is None
        and [
            pre_tokenizer.get(name)
            for name in ("type", "add_prefix_space", "use_regex")
        ]
        == ["ByteLevel", False, True]
        and not any(
            model[name]
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_plain_bpe:
        return None
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    base_vocab = {
        token: rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    if [base_vocab.get("".join(pair)) for pair in model["merges"]] != list(
        range(256, len(base_vocab))
    ):
        return None
    byte_decoder = dict(
        enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), 0x100)
    )
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in base_vocab.items()
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
