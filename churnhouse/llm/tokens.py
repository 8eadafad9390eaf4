"""Tokenize text by encoding distinct words and caching the results.

If a tokenizer never merges a word with the whitespace or punctuation after it, encoding each word with its leading
whitespace gives the same ids as encoding the full text. Most words in a corpus repeat, so most work is a cache lookup.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from churnhouse.llm.batches import RaggedArray

ID_TYPE = "<u4"
TEXT_SLICE_BYTES = 2 << 20

_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 48
_WORDS_PER_CALL = 512
_CONTROL, _SPACE, _MARK, _LETTER, _OTHER = range(5)
_PROBE_TEXT = " One  word,\tthen\n\nit's 2 more.\r\n  \u00a0 Finé \u2003 e\u0301 \n"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Text encoder that wraps a word-level encoding function with a bounded cache."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[Sequence[int]]],
        special_tokens: Iterable[str],
    ) -> None:
        self._encode_words = encode_words
        self._byte_classes = _byte_classes(uncut="".join(special_tokens))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array, eos_id: int | None = None) -> RaggedArray:
        """Return the token ids of each text, appending ``eos_id`` if given."""
        text_bytes = RaggedArray.of_binary(texts)
        split_offsets = _find_word_boundaries(text_bytes, self._byte_classes)
        words = (
            RaggedArray(text_bytes.values, split_offsets)
            .to_binary()
            .dictionary_encode()
        )
        distinct_ids = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, word_bounds = RaggedArray.of_binary(
            pa.array(distinct_ids, pa.large_binary()).take(words.indices), ID_TYPE
        )
        bounds = word_bounds[np.searchsorted(split_offsets, text_bytes.bounds)]
        if eos_id is None:
            return RaggedArray(ids, bounds)
        return RaggedArray(
            np.insert(ids, bounds[1:], eos_id), bounds + np.arange(len(bounds))
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        """Return the packed ids of each word. Cache eviction keeps the older half, which holds the frequent words."""
        if len(self._known) > _CACHED_WORDS:
            self._known = dict(islice(self._known.items(), _CACHED_WORDS // 2))
        packed_ids = list(map(self._known.get, words))
        cache_misses = [idx for idx, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for idx, ids in zip(
                indices,
                self._encode_words(
                    [words[i].decode(errors="replace") for i in indices]
                ),
            ):
                packed_ids[idx] = array("I", ids).tobytes()
                if len(words[idx]) <= _MAX_CACHED_WORD_LENGTH:
                    self._known[words[idx]] = packed_ids[idx]
        return packed_ids


def read_tokenizer(path: str) -> str:
    """Read a ``tokenizers`` JSON definition so it can be sent to the executors with a job.

    Raises ``ValueError`` if word-by-word encoding of a probe text differs from encoding it in full.
    """
    definition = Path(path).read_text(encoding="utf-8")
    expected_ids = (
        _build_plain_tokenizer(definition)
        .encode(_PROBE_TEXT, add_special_tokens=False)
        .ids
    )
    if (
        library_encoder(definition).encode(pa.array([_PROBE_TEXT])).values.tolist()
        != expected_ids
    ):
        raise ValueError(f"The tokenizer in {path} cannot be applied word by word")
    return definition


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> WordEncoder:
    """Return an encoder backed by the ``tokenizers`` library, cached per process. It adds no special tokens."""
    tokenizer = _build_plain_tokenizer(definition)

    def encode_words(words: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ]

    return WordEncoder(
        encode_words,
        [token.content for token in tokenizer.get_added_tokens_decoder().values()],
    )


def _build_plain_tokenizer(definition: str) -> Tokenizer:
    # Disable tokenizer parallelism by default, since Spark already runs a worker on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _byte_classes(uncut: str) -> bytes:
    """Build the byte-class lookup table. ``uncut`` characters are never delimiters, so special tokens stay intact."""
    classes = bytearray([_CONTROL] * 0x21 + [_OTHER] * 0xDF)
    for byte_class, chars in {_SPACE: " \n", _MARK: string.punctuation}.items():
        for char in set(chars) - set(uncut):
            classes[ord(char)] = byte_class
    for letter in string.ascii_letters:
        classes[ord(letter)] = _LETTER
    return bytes(classes)


def _find_word_boundaries(text_bytes: RaggedArray, byte_classes: bytes) -> np.ndarray:
    """Return split offsets: text boundaries, punctuation after a letter, and spaces after definite non-whitespace."""
    data = text_bytes.values
    classes = np.frombuffer(data.tobytes().translate(byte_classes), np.uint8)
    before, after = classes[:-1], classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((after == _SPACE) & (before > _SPACE)) | (
        (after == _MARK) & (before == _LETTER)
    )
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[text_bytes.bounds] = True
    return np.flatnonzero(is_boundary)
