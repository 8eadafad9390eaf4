"""Vectorized hashing of words and word shingles. All hashes are 64-bit and deterministic across runs."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from churnhouse.llm.batches import RaggedArray, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class HashedWords(NamedTuple):
    """Word hashes for each text, with each word's start and end byte offsets in the concatenated texts."""

    hashes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a fixed uint64 permutation in which every input bit affects every output bit."""
    mixed = values + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def permutation_multipliers(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers. Each permutes the uint32 values and is a good enough hash for ranking."""
    return mix64(np.arange(count, dtype=np.uint64)).astype(np.uint32) | 1


def hash_words(texts: RaggedArray, separators: bytes) -> HashedWords:
    """Split UTF-8 texts on the ASCII separators and hash each word, lowercasing ASCII letters only."""
    lowercased = texts.values.tobytes().lower()
    in_word = np.frombuffer(
        b"\0%b\0"
        % lowercased.translate(bytes(byte not in separators for byte in range(256))),
        bool,
    )
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(in_word[1:] & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word)

    # Read each word in 8-byte blocks and mix each block with its distance from the end of the word.
    block_counts = (ends - starts + 7) // 8
    block_offsets = np.repeat(starts, block_counts) + 8 * concat_ranges(block_counts)
    remaining = np.repeat(ends, block_counts) - block_offsets
    uint64_view = np.ndarray(
        len(lowercased), "<u8", lowercased + bytes(8), strides=(1,)
    )
    block_hashes = mix64(
        (uint64_view[block_offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
        + remaining.view(np.uint64) * _GOLDEN_GAMMA
    )
    return HashedWords(
        RaggedArray(
            RaggedArray.of_sizes(block_hashes, block_counts).sums(),
            np.searchsorted(starts, texts.bounds),
        ),
        starts,
        ends,
    )


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each text's ``width``-word shingles, in order. A non-empty text with fewer words yields one shingle."""
    padding = width - 1
    padded = np.insert(words.values, np.repeat(words.bounds[1:], padding), 0)
    rolling_hashes = padded[: len(padded) - padding].copy()
    for offset in range(1, width):
        rolling_hashes *= _GOLDEN_GAMMA
        rolling_hashes += padded[offset : len(rolling_hashes) + offset]
    counts = np.maximum(words.sizes - padding, np.minimum(words.sizes, 1))
    starts = words.bounds[:-1] + padding * np.arange(len(counts))
    return RaggedArray.of_sizes(
        mix64(rolling_hashes[np.repeat(starts, counts) + concat_ranges(counts)]), counts
    )


def distinct(rows: RaggedArray) -> RaggedArray:
    """Return each row's distinct values in ascending order."""
    sorted_rows = RaggedArray(rows.values.copy(), rows.bounds)
    for row in sorted_rows.rows():
        row.sort()
    is_first = np.ones(len(sorted_rows.values) + 1, bool)
    is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_first[rows.bounds] = True
    indices = np.flatnonzero(is_first[:-1])
    return RaggedArray(
        sorted_rows.values[indices], np.searchsorted(indices, rows.bounds)
    )
