"""Simple-8b word-aligned encoding (Anh and Moffat, 2010) of unsigned 32-bit ids, with escapes for outliers.

The top four bits of a 64-bit word select how many ids are packed into the other 60 bits, lowest slot first. An all-ones
slot is an escape marker: its id is read from a separate list, so a rare large id does not force wider slots on its
neighbours. Words never span blocks, so decoding can start at any block given its word and escape offsets.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from churnhouse.llm.batches import RaggedArray, concat_ranges

BLOCK_IDS = 256
WORD_TYPE, ESCAPE_TYPE = "<u8", "<u4"

# Slot count for each selector. The first two use zero-width slots and encode runs of zeros.
_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_PAYLOAD_BITS = 60
_WIDTHS = (_PAYLOAD_BITS // _COUNTS).astype(np.uint8)
_BIT_MASKS = (np.uint64(1) << _WIDTHS) - np.uint64(1)
_COUNTS_LCM = int(np.lcm.reduce(_COUNTS))
_INFEASIBLE_COST = np.uint16(0xFFFF)


class EncodedBatch(NamedTuple):
    """Packed words and escaped ids per row, with the start offset of each block and a final end offset."""

    words: RaggedArray
    escapes: RaggedArray
    word_offsets: RaggedArray
    escape_offsets: RaggedArray


def encode(rows: RaggedArray) -> EncodedBatch:
    """Encode each row of ids in blocks of 256."""
    ids = rows.values
    block_counts = -(-rows.sizes // BLOCK_IDS)
    row_idx = np.repeat(np.arange(len(block_counts)), block_counts + 1)
    edges = np.minimum(
        rows.bounds[row_idx] + BLOCK_IDS * concat_ranges(block_counts + 1),
        rows.bounds[row_idx + 1],
    )
    block_bounds = np.union1d(edges, rows.bounds)

    best_selectors = _choose_selectors(ids, block_bounds)
    word_starts = _find_word_starts(best_selectors, block_bounds)
    selectors = best_selectors[word_starts]
    shifts, masks = _slot_shifts_and_masks(selectors)
    payloads = np.bitwise_or.reduceat(np.minimum(ids, masks) << shifts, word_starts)
    words = payloads | (selectors.astype(np.uint64) << _PAYLOAD_BITS)
    escape_idx = np.flatnonzero((ids >= masks) & (masks > 0))

    def split_by_row(values: np.ndarray, positions: np.ndarray) -> RaggedArray:
        return RaggedArray(values, np.searchsorted(positions, rows.bounds))

    def get_offsets(positions: np.ndarray) -> RaggedArray:
        row_starts = np.searchsorted(positions, rows.bounds)
        return RaggedArray.of_sizes(
            np.searchsorted(positions, edges) - row_starts[row_idx], block_counts + 1
        )

    return EncodedBatch(
        split_by_row(words, word_starts),
        split_by_row(ids[escape_idx], escape_idx),
        get_offsets(word_starts),
        get_offsets(escape_idx),
    )


def decode(words: RaggedArray, escapes: np.ndarray) -> RaggedArray:
    """Decode rows of complete blocks in one vectorized pass. ``escapes`` holds the escaped ids of all rows."""
    selectors = (words.values >> _PAYLOAD_BITS).astype(np.uint8)
    shifts, masks = _slot_shifts_and_masks(selectors)
    slots = (np.repeat(words.values, _COUNTS[selectors]) >> shifts) & masks
    escape_idx = np.flatnonzero((slots == masks) & (masks > 0))
    if len(escape_idx) != len(escapes):
        raise ValueError(
            f"The words call for {len(escape_idx)} escaped ids, but there are {len(escapes)}"
        )
    slots[escape_idx] = escapes
    ids = RaggedArray.of_sizes(slots.astype(ESCAPE_TYPE), _COUNTS[selectors])
    return RaggedArray(ids.values, ids.bounds[words.bounds])


def _choose_selectors(ids: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """Pick the selector minimising bits per id for a word starting at each position. An escape costs half a word."""
    remaining_in_block = _repeat_low_bytes(
        block_bounds[1:] - 1, np.diff(block_bounds)
    ) - _wrapping_byte_range(len(ids))
    min_cost = np.full(len(ids), _INFEASIBLE_COST)
    for selector, (count, mask) in enumerate(
        zip(_COUNTS.tolist(), _BIT_MASKS.tolist())
    ):
        escape_counts = _window_sums((ids >= max(mask, 1)).view(np.uint8), count)
        infeasible = remaining_in_block[: len(escape_counts)] < count - 1
        if not mask:
            infeasible |= escape_counts > 0
        cost = (escape_counts + np.uint16(2)) * (
            _COUNTS_LCM // count * len(_COUNTS)
        ) + selector
        np.minimum(
            min_cost[: len(cost)],
            cost | infeasible * _INFEASIBLE_COST,
            out=min_cost[: len(cost)],
        )
    return min_cost.astype(np.uint8) & (len(_COUNTS) - 1)


def _window_sums(flags: np.ndarray, width: int) -> np.ndarray:
    """Compute sliding-window sums over ``width`` flags by recursive doubling."""
    if width == 1:
        return flags
    step = 1 if width % 2 else width // 2
    partial_sums = _window_sums(flags, width - step)
    return partial_sums[:-step] + (
        flags[width - 1 :] if step == 1 else partial_sums[step:]
    )


def _find_word_starts(selectors: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """Return the start position of each word, advancing through all blocks in lockstep."""
    is_start = np.zeros(len(selectors), bool)
    positions = block_bounds[:-1]
    ends = block_bounds[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + _COUNTS[selectors[positions]]
        in_block = positions < ends
        positions = positions[in_block]
        ends = ends[in_block]
    return np.flatnonzero(is_start)


def _slot_shifts_and_masks(selectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit shift and bit mask of every slot for the given selectors."""
    counts = _COUNTS[selectors]
    slot_idx = _wrapping_byte_range(counts.sum()) - _repeat_low_bytes(
        np.cumsum(counts) - counts, counts
    )
    return slot_idx * np.repeat(_WIDTHS[selectors], counts), np.repeat(
        _BIT_MASKS[selectors], counts
    )


def _repeat_low_bytes(positions: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """Repeat positions modulo 256, which is enough for distances within a block and uses an eighth of the memory."""
    return np.repeat(positions.astype(np.uint8), repeats)


def _wrapping_byte_range(length: int) -> np.ndarray:
    return np.tile(np.arange(256, dtype=np.uint8), length // 256 + 1)[:length]
