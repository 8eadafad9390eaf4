"""Static byte-level prediction by partial matching (PPM), using escape method C with exclusions (Moffat, 1990).

An n-gram is a byte and its preceding context, packed into one integer with nine bits per byte and the last byte in the
lowest bits. Each byte is offset by one, so n-grams of different lengths never collide and the empty context is 0.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from churnhouse.llm.batches import RaggedArray

MAX_ORDER = 6

_DIGIT_BITS = 9
_ALPHABET = 256
_WINDOW_BYTES = 2 << 20


def gram_mask(length: int) -> int:
    """Return the bit mask that selects the last ``length`` bytes of an n-gram."""
    return (1 << _DIGIT_BITS * length) - 1


def iter_ngrams(texts: RaggedArray, order: int) -> Iterator[RaggedArray]:
    """Yield each byte with up to ``order`` preceding bytes of its text, grouped by text, in bounded-size windows."""
    for start in range(0, len(texts.values), _WINDOW_BYTES):
        overlap = min(start, order)
        digits = (
            texts.values[start - overlap : start + _WINDOW_BYTES].astype(np.uint16) + 1
        )
        padded = np.concatenate([np.zeros(order - overlap, np.uint16), digits])
        keys = np.zeros(len(digits) - overlap, np.int64)
        for offset in range(order + 1):
            keys <<= _DIGIT_BITS
            keys |= padded[offset : offset + len(keys)]
        for context_length in range(order):
            positions = texts.bounds[:-1] + context_length - start
            keys[positions[(positions >= 0) & (positions < len(keys))]] &= gram_mask(
                context_length + 1
            )
        yield RaggedArray(keys, np.clip(texts.bounds - start, 0, len(keys)))


class ContextTree:
    """N-gram counts for one language. Every suffix of an n-gram must also be present."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, order: int) -> None:
        sort_idx = np.argsort(keys)
        self.order = order
        self._grams = keys[sort_idx]
        self._counts = counts[sort_idx]
        self._contexts, context_starts, self._followers = np.unique(
            self._grams >> _DIGIT_BITS, return_index=True, return_counts=True
        )
        self._totals = np.add.reduceat(self._counts, context_starts)
        # Escaping from a context excludes the symbols seen in it. Precompute their total in the next shorter context.
        masks = np.array([gram_mask(length) for length in range(order + 2)])
        suffixes = self._grams & masks[np.searchsorted(masks, self._grams) - 1]
        self._excluded = np.add.reduceat(
            self._counts[np.searchsorted(self._grams, suffixes)], context_starts
        )

    def bits(self, keys: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, backing off from the longest context until it is found."""
        bits = np.zeros(len(keys))
        excluded_total, excluded_symbols = np.zeros((2, len(keys)), np.int64)
        pending = np.ones(len(keys), bool)
        for length in range(self.order, -1, -1):
            active_idx = np.flatnonzero(pending & (keys > gram_mask(length)))
            context_idx, has_context = _search_sorted(
                self._contexts,
                (keys[active_idx] & gram_mask(length + 1)) >> _DIGIT_BITS,
            )
            active_idx = active_idx[has_context]
            context_idx = context_idx[has_context]
            ngram_idx, has_byte = _search_sorted(
                self._grams, keys[active_idx] & gram_mask(length + 1)
            )
            # If every symbol in a context is excluded, only the escape remains and it costs zero bits.
            escape_count = np.maximum(
                self._followers[context_idx] - excluded_symbols[active_idx], 1
            )
            total = (
                self._totals[context_idx] - excluded_total[active_idx] + escape_count
            )
            bits[active_idx] += np.log2(
                total / np.where(has_byte, self._counts[ngram_idx], escape_count)
            )
            excluded_total[active_idx], excluded_symbols[active_idx] = (
                self._excluded[context_idx],
                self._followers[context_idx],
            )
            pending[active_idx[has_byte]] = False
        bits[pending] += np.log2(_ALPHABET - excluded_symbols[pending])
        return bits


def code_lengths(texts: RaggedArray, trees: Sequence[ContextTree]) -> np.ndarray:
    """Return code lengths in bits, with a row per text and a column per tree. Duplicate n-grams are scored once."""
    lengths = np.zeros((len(texts.sizes), len(trees)))
    for window in iter_ngrams(texts, max(tree.order for tree in trees)):
        encoded = pa.array(window.values).dictionary_encode()
        keys, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
        dictionary_idx = encoded.indices.to_numpy().astype(np.intp)
        for tree_idx, tree in enumerate(trees):
            lengths[:, tree_idx] += RaggedArray(
                tree.bits(keys)[inverse].take(dictionary_idx), window.bounds
            ).sums()
    return lengths


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys
