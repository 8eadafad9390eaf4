"""Byte-level byte pair encoding (BPE) and decoding with a pretrained vocabulary and its ranked merges."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from churnhouse.llm.batches import RaggedArray, with_computed_columns
from churnhouse.llm.columns import text_or_empty
from churnhouse.llm.tokens import TEXT_SLICE_BYTES, WordEncoder

# Splits text into pre-tokens, which merges never cross. Regex engines differ in Unicode version, and therefore in what
# counts as a letter, so use the ``tokenizers`` engine that the vocabularies were built for.
_PRE_TOKENIZER = Split(
    Regex(
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    ),
    "isolated",
)

# Byte-level vocabularies map printable Latin-1 bytes to themselves and all other bytes to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(0x100) if byte not in _PRINTABLE]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + i): byte for i, byte in enumerate(_UNPRINTABLE)
}

_NO_SYMBOL = -1

Merges = Mapping[tuple[int, int], tuple[int, int]]


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, using a JSON file in the ``tokenizers`` library format.

    There is no truncation, padding or special token insertion. Special tokens already in the text map to their ids.
    Null or empty text gives an empty list. Rows are encoded independently from ``text`` alone, without a shuffle.
    """
    definition = _read_definition(tokenizer_path)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [_load_vocabulary(definition).encoder.encode(texts).to_lists()]

    return with_computed_columns(
        docs, text_or_empty(), "ids array<int>", encode_batch, TEXT_SLICE_BYTES
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column, including special tokens.

    Null and unknown ids are skipped, and a null list gives an empty string. Invalid UTF-8 is replaced with U+FFFD.
    """
    token_bytes = _load_vocabulary(_read_definition(tokenizer_path)).spellings
    return with_computed_columns(
        df,
        F.col("ids"),
        "decoded string",
        lambda ids: [decode_token_ids(ids, token_bytes)],
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Combine ``encode`` and ``decode`` in a single UDF, so each task uses one Python worker instead of two."""
    definition = _read_definition(tokenizer_path)

    def round_trip_batch(texts: pa.Array) -> list:
        vocabulary = _load_vocabulary(definition)
        ids = vocabulary.encoder.encode(texts).to_lists()
        return [ids, decode_token_ids(ids, vocabulary.spellings)]

    return with_computed_columns(
        docs,
        text_or_empty(),
        "ids array<int>, decoded string",
        round_trip_batch,
        TEXT_SLICE_BYTES,
    )


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Merge adjacent symbols until no merge applies, lowest rank first and leftmost first on ties.

    ``merges`` maps each pair to its rank and merged id. Symbols are kept in a doubly linked list and candidate pairs in
    a heap, giving O(n log n) time. Stale heap entries are skipped when popped.
    """
    heap = [
        (merge, left)
        for left, pair in enumerate(pairwise(symbols))
        if (merge := merges.get(pair))
    ]
    # One trailing sentinel covers both ends, because the first symbol's previous index is -1.
    symbols = [*symbols, _NO_SYMBOL]
    prev_index = list(range(-1, len(symbols)))
    next_index = list(range(1, len(symbols) + 1))
    heapify(heap)
    while heap:
        merge, left = heappop(heap)
        right = next_index[left]
        if merges.get((symbols[left], symbols[right])) != merge:
            continue
        symbols[left], symbols[right] = merge[1], _NO_SYMBOL
        next_index[left] = next_index[right]
        prev_index[next_index[left]] = left
        if merge := merges.get((symbols[prev_index[left]], symbols[left])):
            heappush(heap, (merge, prev_index[left]))
        if merge := merges.get((symbols[left], symbols[next_index[left]])):
            heappush(heap, (merge, left))
    return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


def decode_token_ids(id_lists: pa.Array, token_bytes: pa.Array) -> list[str]:
    """Decode each id list to a string. Unknown ids map to the last entry of ``token_bytes``, which is empty."""
    unknown_id = len(token_bytes) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    tokens = RaggedArray.of_binary(
        token_bytes.take(np.where(ids < 0, unknown_id, np.minimum(ids, unknown_id)))
    )
    ids_by_row = RaggedArray.of_sizes(
        ids, id_lists.value_lengths().fill_null(0).to_numpy()
    )
    texts = RaggedArray(tokens.values, tokens.bounds[ids_by_row.bounds])
    return [text.tobytes().decode(errors="replace") for text in texts.rows()]


class Vocabulary:
    """Encoding and decoding lookup tables for a byte-level BPE tokenizer."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        _require_byte_level(config)
        vocab = config["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._merges = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._byte_ids = [
            vocab[char] for char in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        ]
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first or '(?!)'})")

        id_to_bytes = {
            token_id: bytes(map(_CHAR_TO_BYTE.get, token))
            for token, token_id in vocab.items()
            if token not in self._added
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self.spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.large_binary(),
        )
        self.encoder = WordEncoder(lambda words: map(self.encode, words), self._added)

    def encode(self, text: str) -> list[int]:
        """Encode a single text as token ids."""
        ids = []
        for segment in self._added_pattern.split(text):
            if segment in self._added:
                ids.append(self._added[segment])
                continue
            for pre_token, _ in _PRE_TOKENIZER.pre_tokenize_str(segment):
                ids += merge_symbols(
                    [self._byte_ids[byte] for byte in pre_token.encode()], self._merges
                )
        return ids


@lru_cache(maxsize=1)
def _load_vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def _read_definition(path: str) -> str:
    definition = Path(path).read_text(encoding="utf-8")
    _require_byte_level(json.loads(definition))
    return definition


def _require_byte_level(config: dict) -> None:
    """Raise ``ValueError`` for unsupported tokenizer options that would change the token ids."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
