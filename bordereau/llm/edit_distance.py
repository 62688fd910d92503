"""Batched approximate substring edit distance using the bit-parallel algorithm of Myers (1999)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from bordereau.llm.arrays import code_points, lengths_to_offsets

# Patterns are packed into integers of about this many bits, small enough to fit in the CPU cache.
_BATCH_BITS = 1 << 17


@dataclass(frozen=True)
class Slices:
    """Strings stored as possibly overlapping slices of a shared code point array."""

    letters: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Slices:
        offsets = lengths_to_offsets([len(text) for text in texts])
        return cls(code_points("".join(texts)), offsets[:-1], offsets[1:])

    @property
    def lengths(self) -> np.ndarray:
        return self.stops - self.starts

    def __getitem__(self, indices: np.ndarray) -> Slices:
        return Slices(self.letters, self.starts[indices], self.stops[indices])

    def within(self, starts: np.ndarray, stops: np.ndarray) -> Slices:
        """Clip each slice to the given start and stop offsets into `letters`."""
        return Slices(
            self.letters,
            np.clip(starts, self.starts, self.stops),
            np.clip(stops, self.starts, self.stops),
        )

    def rows(self, offsets: np.ndarray, width: int, fill_value: int) -> np.ndarray:
        """Return a matrix of `width` code points from each offset, padded with `fill_value` outside the slice."""
        positions = offsets[:, None] + np.arange(width)
        in_bounds = (positions >= self.starts[:, None]) & (
            positions < self.stops[:, None]
        )
        matrix = np.full(positions.shape, fill_value, np.int32)
        matrix[in_bounds] = self.letters[positions[in_bounds]]
        return matrix


def least_distances(patterns: Slices, texts: Slices) -> np.ndarray:
    """Return the minimum Levenshtein distance between each pattern and any substring of its paired text."""
    distances = patterns.lengths
    size_buckets = 64 * np.frexp(patterns.lengths)[1] + np.frexp(texts.lengths)[1]
    for bucket in np.unique(size_buckets):
        indices = np.flatnonzero(size_buckets == bucket)
        lanes = max(_BATCH_BITS // (distances[indices].max() + 8), 1)
        for batch in np.split(indices, range(lanes, len(indices), lanes)):
            distances[batch] = _bit_parallel_distances(patterns[batch], texts[batch])
    return distances


def _bit_parallel_distances(patterns: Slices, texts: Slices) -> np.ndarray:
    """Run Myers' algorithm on a batch, encoding one column of all distance matrices as two bit vectors.

    `vp` and `vn` mark positive and negative vertical deltas, `hp` and `hn` horizontal deltas, and `d0` zero diagonal
    deltas. Each pattern has a byte-aligned lane and ends just below its top bit, a guard bit that stops carries.
    """
    lanes = len(patterns.starts)
    lane_bytes = patterns.lengths.max() // 8 + 1
    pattern_chars = patterns.rows(
        patterns.stops + 1 - 8 * lane_bytes, 8 * lane_bytes, -1
    )
    row_mask = _packed(pattern_chars >= 0)
    last_row_mask = row_mask & ~(row_mask >> 1)
    vp, vn, top_bytes = row_mask, 0, bytearray()
    for column in texts.rows(texts.starts, texts.lengths.max(), -2).T:
        eq = _packed(pattern_chars == column[:, None])
        d0 = ((eq & vp) + vp ^ vp | eq | vn) & row_mask
        hp, hn = (vn | row_mask ^ (d0 | vp)) << 1, vp & d0
        delta_bits = hp & last_row_mask << 1 | hn & last_row_mask
        top_bytes += delta_bits.to_bytes(lanes * lane_bytes, "little")[
            lane_bytes - 1 :: lane_bytes
        ]
        vp = (hn << 1 | row_mask ^ (d0 | hp)) & row_mask
        vn = hp & d0
    delta_flags = np.frombuffer(top_bytes, np.uint8).reshape(-1, lanes).astype(np.int32)
    return patterns.lengths + np.cumsum(
        (delta_flags >> 7) - (delta_flags >> 6 & 1), axis=0
    ).min(axis=0, initial=0)


def _packed(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little"), "little")
