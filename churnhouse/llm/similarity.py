"""The Jaccard similarity criterion for near duplicates, and the min-max sketches used to find candidates."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from churnhouse.llm.batches import RaggedArray
from churnhouse.llm.columns import SPACES
from churnhouse.llm.shingles import (
    distinct,
    hash_shingles,
    hash_words,
    mix64,
    permutation_multipliers,
)


@dataclass(frozen=True)
class Similarity:
    """Two texts are linked if the Jaccard similarity of their word shingle sets is at least ``percent``.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than ``shingle_words``
    words yields one shingle. A text with no words has no shingles and matches nothing.

    A signature has ``2 * band_pairs`` LSH bands of ``band_width`` values. With the defaults, the probability that a
    pair shares no band is 3 in a million exactly at the threshold, and 7 in a billion at 85% similarity.
    """

    shingle_words: int = 5
    percent: int = 80
    band_pairs: int = 16
    band_width: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.band_pairs, self.band_width) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"Invalid settings: {self}")

    def miss_probability(self) -> float:
        """Return the probability that a pair exactly at the threshold shares no band (a false negative)."""
        return (1 - (self.percent / 100) ** self.band_width) ** (2 * self.band_pairs)

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct shingle hashes in ascending order."""
        word_hashes = hash_words(RaggedArray.of_binary(texts), SPACES.encode()).hashes
        return distinct(hash_shingles(word_hashes, self.shingle_words))

    def signatures(self, shingle_sets: RaggedArray) -> np.ndarray:
        """Compute min-max signatures (Ji et al., 2013): one row per set, with per-permutation minima and then maxima.

        Two sets share a minimum or a maximum, each with probability equal to their similarity, so a full signature
        needs only half as many permutations. The two come from different shingles, which also lowers the variance.
        An empty set yields zeros.
        """
        multipliers = permutation_multipliers(self.band_pairs * self.band_width)
        non_empty = shingle_sets.sizes > 0
        shingles = shingle_sets.values.astype(np.uint32)
        starts = shingle_sets.bounds[:-1][non_empty]
        extrema = np.zeros((2, len(multipliers), len(non_empty)), np.uint32)
        permuted = np.empty_like(shingles)
        for i, multiplier in enumerate(multipliers):
            np.multiply(shingles, multiplier, out=permuted)
            extrema[0, i, non_empty] = np.minimum.reduceat(permuted, starts)
            extrema[1, i, non_empty] = np.maximum.reduceat(permuted, starts)
        return extrema.reshape(-1, len(non_empty)).T

    def sketch(self, texts: pa.Array) -> list:
        """Return each text's shingle set size, a 128-bit fingerprint of the set, and the LSH bucket for each band."""
        shingle_sets = self.sets(texts)
        fingerprints = np.stack(
            [
                shingle_sets.sums(),
                RaggedArray(mix64(shingle_sets.values), shingle_sets.bounds).sums(),
            ],
            axis=1,
        )
        bands = self.signatures(shingle_sets).reshape(len(texts), -1, self.band_width)
        buckets = np.arange(bands.shape[1], dtype=np.uint64)
        for i in range(self.band_width):
            buckets = mix64(mix64(buckets) + bands[:, :, i])
        return [
            shingle_sets.sizes,
            _matrix_to_ragged(fingerprints).to_binary(),
            _matrix_to_ragged(buckets.astype(np.int64)).to_lists(),
        ]

    def linked(self, pairs: pa.StructArray) -> list[list[bool]]:
        """Return whether each text pair meets the Jaccard threshold, computed on the full shingle sets."""
        left, right = map(self.sets, pairs.flatten())
        overlap = np.array(
            [
                len(np.intersect1d(*pair, assume_unique=True))
                for pair in zip(left.rows(), right.rows())
            ]
        )
        return [
            (overlap > 0)
            & (100 * overlap >= self.percent * (left.sizes + right.sizes - overlap))
        ]


def _matrix_to_ragged(matrix: np.ndarray) -> RaggedArray:
    return RaggedArray(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
