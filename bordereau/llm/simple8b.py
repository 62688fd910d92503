"""Vectorized Simple-8b word-aligned integer encoding (Anh and Moffat, 2010).

The top four bits of a 64-bit word select how many values are packed into the other 60, starting at the lowest bits.
Words never cross block boundaries, so any block can be decoded from its offset alone. Values that are negative
or would need a full word are escaped: the slot holds 0 and the value is stored in a separate array.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from bordereau.llm.arrays import lengths_to_offsets

# Values per word and bits per value for selectors 0 to 15.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)
BLOCK_VALUES = 1024
ESCAPE_THRESHOLD = 1 << 30

_PAYLOAD_BITS = 60


@dataclass(frozen=True)
class PackedBlocks:
    """Encoded words, their block offsets, and the escaped values with their positions in ascending order."""

    words: np.ndarray
    block_offsets: np.ndarray
    escape_places: np.ndarray
    escape_values: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> PackedBlocks:
        """Encode signed 64-bit integers, greedily packing as many consecutive values as fit into each word."""
        values = np.array(values, np.int64)
        escape_positions = np.flatnonzero(values.view(np.uint64) >= ESCAPE_THRESHOLD)
        escape_values = values[escape_positions]
        values[escape_positions] = 0

        best_selectors = _choose_selectors(values)
        starts = _find_word_starts(COUNTS.astype(np.uint8)[best_selectors])
        selectors = best_selectors[starts]
        words = np.zeros(len(starts), np.uint64)
        for selector, word_indices, positions, shifts in _group_by_selector(
            selectors, starts
        ):
            payloads = np.bitwise_or.reduce(
                values.view(np.uint64)[positions] << shifts, axis=0
            )
            words[word_indices] = payloads | selector << _PAYLOAD_BITS
        block_offsets = np.append(
            np.flatnonzero(starts % BLOCK_VALUES == 0), len(words)
        )
        return cls(words, block_offsets, escape_positions, escape_values)

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode values from `start` up to `stop` (default: the end), unpacking only the blocks that contain them."""
        num_blocks = len(self.block_offsets) - 1
        stop = num_blocks * BLOCK_VALUES if stop is None else stop
        start_block = min(start // BLOCK_VALUES, num_blocks)
        stop_block = min(-(-stop // BLOCK_VALUES), num_blocks)
        words = self.words[
            self.block_offsets[start_block] : self.block_offsets[stop_block]
        ].view(np.uint64)
        selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
        starts = lengths_to_offsets(COUNTS[selectors])
        values = np.empty(starts[-1], np.int64)
        for selector, word_indices, positions, shifts in _group_by_selector(
            selectors, starts
        ):
            values[positions] = (
                words[word_indices] >> shifts & (1 << int(WIDTHS[selector])) - 1
            )

        base_offset = start_block * BLOCK_VALUES
        escapes = slice(
            *np.searchsorted(
                self.escape_places, [base_offset, base_offset + len(values)]
            )
        )
        values[self.escape_places[escapes] - base_offset] = self.escape_values[escapes]
        return values[start - base_offset : stop - base_offset]


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position without crossing a block boundary."""
    sentinel_width = _PAYLOAD_BITS + 1
    bit_widths = np.frexp(values)[1].astype(np.uint8)
    bit_widths = np.pad(
        bit_widths, (0, -len(values) % BLOCK_VALUES), constant_values=sentinel_width
    ).reshape(-1, BLOCK_VALUES)
    bit_widths = np.pad(
        bit_widths, [(0, 0), (0, COUNTS[0])], constant_values=sentinel_width
    )
    max_widths = np.zeros((len(bit_widths), BLOCK_VALUES), np.uint8)
    num_scanned = 0
    selectors = np.full(max_widths.shape, len(COUNTS), np.uint8)
    # If a selector fits, so do all that pack fewer values, so the number that fit identifies the densest one.
    for count, width in zip(COUNTS[::-1].tolist(), WIDTHS[::-1].tolist()):
        for lookahead in range(num_scanned, count):
            np.maximum(
                max_widths,
                bit_widths[:, lookahead : lookahead + BLOCK_VALUES],
                out=max_widths,
            )
        num_scanned, fits = count, max_widths <= width
        if not fits.any():
            break
        selectors -= fits
    return selectors.ravel()[: len(values)]


def _find_word_starts(counts: np.ndarray) -> np.ndarray:
    """Return the position of each word's first value, scanning all blocks at once."""
    is_word_start = np.zeros(len(counts), bool)
    positions = np.arange(0, len(counts), BLOCK_VALUES)
    while len(positions):
        is_word_start[positions] = True
        positions = positions + counts[positions]
        positions = positions[
            (positions % BLOCK_VALUES != 0) & (positions < len(counts))
        ]
    return np.flatnonzero(is_word_start)


def _group_by_selector(selectors: np.ndarray, starts: np.ndarray):
    """Yield each selector in use, its word indices, and the value positions and bit shift for each slot."""
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        slots = np.arange(COUNTS[selector])[:, None]
        yield selector, word_indices, starts[word_indices] + slots, slots.astype(
            np.uint64
        ) * WIDTHS[selector]
