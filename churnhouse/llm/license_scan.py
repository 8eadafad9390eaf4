"""License notice detection in long texts: MinHash LSH finds candidate templates, exact containment verifies them.

The Jaccard similarity of a full text to a short notice is too low for MinHash, so texts are split into sliding windows.
Templates are bucketed by length. A bucket's windows are four strides long and advance by one stride, so any passage of
three strides plus one shingle fits entirely in some window. This gives a lower bound on the similarity between a
template and a window that contains it, and each bucket uses enough bands for that worst case.

Windows are only used for candidate generation. Containment is computed over passages starting at every word, so matches
do not depend on stride alignment.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnhouse.llm.batches import RaggedArray, concat_ranges, with_computed_columns
from churnhouse.llm.columns import text_or_empty
from churnhouse.llm.license_templates import Template, standard_templates
from churnhouse.llm.shingles import (
    HashedWords,
    hash_shingles,
    hash_words,
    permutation_multipliers,
)

SHINGLE_WORDS = 2
WINDOW_STRIDES = 4

_BAND_WIDTH = 2
_SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
_SLICE_BYTES = 1 << 19
_FILTER_MASK = (1 << 15) - 1
_MATCHES = (
    "matches array<struct<license string, start long, end long, containment double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_percent: int = 80,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Scan each full text and add its ``matches``, ordered by position, and their sorted distinct ``licenses``.

    Text is tokenized on non-alphanumeric ASCII characters and ASCII-lowercased, so line breaks and comment markers are
    ignored. A template matches a passage containing at least ``min_percent`` of its distinct word bigrams. A passage
    can start at any word and is long enough for the template plus one inserted word per bigram allowed to be missing.
    The false negative rate is at most ``miss_probability``, even for the weakest qualifying match.

    Each match has a ``license``, zero-based ``start`` and ``end`` code point offsets, and ``containment``, the fraction
    of bigrams found. Overlaps are resolved by highest containment, then longest match, then license name. Null or empty
    texts have no matches. Rows are scanned independently, regardless of their other columns, with no shuffle.
    """
    index = TemplateIndex(
        standard_templates() if templates is None else templates,
        min_percent,
        miss_probability,
    )
    scanned_df = with_computed_columns(
        docs, text_or_empty(), _MATCHES, lambda texts: [index.scan(texts)], _SLICE_BYTES
    )
    return scanned_df.withColumn(
        "licenses", F.array_sort(F.array_distinct("matches.license"))
    )


def compute_stride(num_shingles: int, max_insertions: int = 0) -> int:
    """Return the smallest power of two >= ``num_shingles // 2`` whose passages fit the shingles and inserted words."""
    stride = 1
    while (
        stride < num_shingles // 2
        or _passage_length(stride) < num_shingles + max_insertions
    ):
        stride *= 2
    return stride


class _TemplateEntry(NamedTuple):
    license: str
    shingles: frozenset[int]
    needed: int


class _TemplateMatch(NamedTuple):
    """A verified template match. ``first`` and ``last`` are inclusive shingle indices in the text."""

    license: str
    found: int
    containment: float
    first: int
    last: int


class TemplateIndex:
    """An LSH index of template band keys. Its size is independent of the corpus."""

    def __init__(
        self, templates: Sequence[Template], min_percent: int, miss_probability: float
    ) -> None:
        words, shingles = _shingle_texts(
            RaggedArray.of_binary(
                pa.array([template.text for template in templates], pa.string())
            )
        )
        if (words.hashes.sizes < SHINGLE_WORDS).any():
            raise ValueError(f"A template needs at least {SHINGLE_WORDS} words")
        by_stride = defaultdict(list)
        for template, row in zip(templates, shingles.rows()):
            shingle_set = frozenset(row.tolist())
            min_overlap = -(-min_percent * len(shingle_set) // 100)
            by_stride[compute_stride(len(row), len(row) - min_overlap)].append(
                _TemplateEntry(template.license, shingle_set, min_overlap)
            )
        self.classes = [
            _LengthBucket(stride, entries, miss_probability)
            for stride, entries in by_stride.items()
        ]

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the ``(license, start, end, containment)`` matches for each text."""
        text_bytes = RaggedArray.of_binary(texts)
        words, shingles = _shingle_texts(text_bytes)
        matches_by_row = defaultdict(set)
        for length_bucket in self.classes:
            for row, match in length_bucket.hits(shingles):
                matches_by_row[row].add(match)

        results = [[] for _ in range(len(texts))]
        for row, matches in matches_by_row.items():
            text_start = text_bytes.bounds[row]
            first_word = words.hashes.bounds[row]
            character_starts = np.flatnonzero(
                text_bytes.values[text_start : text_bytes.bounds[row + 1]] & 0xC0
                != 0x80
            )
            for match in _drop_overlapping_matches(matches):
                span = (
                    words.starts[first_word + match.first],
                    words.ends[first_word + match.last + SHINGLE_WORDS - 1],
                )
                start, end = np.searchsorted(
                    character_starts, np.array(span) - text_start
                ).tolist()
                results[row].append((match.license, start, end, match.containment))
        return results


class _LengthBucket:
    """LSH tables for the templates that share a window size."""

    def __init__(
        self, stride: int, entries: Sequence[_TemplateEntry], miss_probability: float
    ) -> None:
        self.stride = stride
        self.window = WINDOW_STRIDES * stride
        self.worst_similarity = min(
            e.needed / (self.window + len(e.shingles) - e.needed) for e in entries
        )
        self.bands = math.ceil(
            math.log(miss_probability)
            / math.log1p(-(self.worst_similarity**_BAND_WIDTH))
        )
        self._multipliers = permutation_multipliers(self.bands * _BAND_WIDTH).reshape(
            self.bands, _BAND_WIDTH
        )
        self._buckets = [defaultdict(list) for _ in range(self.bands)]
        for entry in entries:
            shingles = np.array(list(entry.shingles), np.uint64).astype(np.uint32)
            signature = (self._multipliers[:, :, None] * shingles).min(axis=2)
            for buckets, key in zip(
                self._buckets, signature.sum(axis=1, dtype=np.uint32).tolist()
            ):
                buckets[key].append(entry)

    def hits(self, shingles: RaggedArray) -> Iterator[tuple[int, _TemplateMatch]]:
        """Yield ``(row, match)`` for each passage that matches one of its text's candidate templates."""
        for row, entry in set(self._candidates(shingles)):
            text_shingles = shingles.values[
                shingles.bounds[row] : shingles.bounds[row + 1]
            ]
            for match in _find_matches(
                text_shingles, entry, _passage_length(self.stride)
            ):
                yield row, match

    def _candidates(
        self, shingles: RaggedArray
    ) -> Iterator[tuple[int, _TemplateEntry]]:
        """Yield ``(row, template)`` for each window with a band collision and enough of the template's shingles."""
        # Split each text into strides, padding with its last shingle so that windows do not cross into the next text.
        stride_counts = np.where(
            shingles.sizes > 0,
            np.maximum(-(-shingles.sizes // self.stride), WINDOW_STRIDES),
            0,
        )
        row_indices = np.repeat(np.arange(len(stride_counts)), stride_counts)
        stride_indices = concat_ranges(stride_counts)
        starts = shingles.bounds[row_indices] + stride_indices * self.stride
        ends = shingles.bounds[row_indices + 1]
        stride_matrix = shingles.values.astype(np.uint32)[
            np.minimum(starts + np.arange(self.stride)[:, None], ends - 1)
        ]

        for window, entry in self._collisions(stride_matrix):
            row = int(row_indices[window])
            start = int(starts[window])
            if stride_indices[window] + WINDOW_STRIDES > stride_counts[row]:
                continue
            window_shingles = shingles.values[
                start : min(start + self.window, ends[window])
            ].tolist()
            if len(entry.shingles.intersection(window_shingles)) >= entry.needed:
                yield row, entry

    def _collisions(self, stride_matrix: np.ndarray) -> set[tuple[int, _TemplateEntry]]:
        """Return ``(window, template)`` pairs that share a band key. Overlapping windows reuse per-stride MinHashes."""
        collisions = set()
        permuted = np.empty_like(stride_matrix)
        num_windows = max(stride_matrix.shape[1] - WINDOW_STRIDES + 1, 0)
        for multipliers, buckets in zip(self._multipliers, self._buckets):
            keys = np.uint32(0)
            for multiplier in multipliers:
                minhashes = np.multiply(stride_matrix, multiplier, out=permuted).min(
                    axis=0
                )
                keys = keys + reduce(
                    np.minimum,
                    (
                        minhashes[step : step + num_windows]
                        for step in range(WINDOW_STRIDES)
                    ),
                )
            prefilter = np.zeros(_FILTER_MASK + 1, bool)
            prefilter[[key & _FILTER_MASK for key in buckets]] = True
            windows = np.flatnonzero(prefilter.take(keys & _FILTER_MASK))
            for window, key in zip(windows.tolist(), keys[windows].tolist()):
                if key in buckets:
                    collisions.update((window, entry) for entry in buckets[key])
        return collisions


def _shingle_texts(texts: RaggedArray) -> tuple[HashedWords, RaggedArray]:
    words = hash_words(texts, _SEPARATORS)
    return words, hash_shingles(words.hashes, SHINGLE_WORDS)


def _passage_length(stride: int) -> int:
    """Return the maximum number of consecutive shingles guaranteed to fit in one window at any offset."""
    return (WINDOW_STRIDES - 1) * stride + 1


def _find_matches(
    text_shingles: np.ndarray, entry: _TemplateEntry, length: int
) -> Iterator[_TemplateMatch]:
    """Yield template matches in every passage of ``length`` shingles, including those truncated at text boundaries."""
    positions = np.flatnonzero(
        np.isin(text_shingles, np.array(list(entry.shingles), np.uint64))
    )
    shared_shingles = text_shingles[positions].tolist()
    # A passage's overlap with the template only changes when one of these positions enters or leaves it.
    starts = np.concatenate([positions - length + 1, positions + 1])
    for low, high in set(
        zip(*np.searchsorted(positions, [starts, starts + length]).tolist())
    ):
        passage_shingles = shared_shingles[low:high]
        if (overlap := len(set(passage_shingles))) >= entry.needed:
            first, last = (
                int(positions[low + offset])
                for offset in _minimal_covering_span(passage_shingles)
            )
            yield _TemplateMatch(
                entry.license, overlap, overlap / len(entry.shingles), first, last
            )


def _minimal_covering_span(shingles: list[int]) -> tuple[int, int]:
    """Return the inclusive span covering all distinct shingles, with the earliest end and then the latest start."""
    last = _last_unseen_index(shingles)
    return last - _last_unseen_index(shingles[last::-1]), last


def _last_unseen_index(shingles: list[int]) -> int:
    return shingles.index(next(reversed(dict.fromkeys(shingles))))


def _drop_overlapping_matches(matches: set[_TemplateMatch]) -> list[_TemplateMatch]:
    covered_positions, selected = set(), []
    for match in sorted(
        matches,
        key=lambda m: (-m.containment, -m.found, m.license, m.last - m.first, m.first),
    ):
        if covered_positions.isdisjoint(
            positions := range(match.first, match.last + 1)
        ):
            covered_positions.update(positions)
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)
