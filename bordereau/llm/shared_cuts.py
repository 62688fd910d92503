"""Compares two segmentations of the same bytes, each given as ascending boundary offsets from 0 to the total length."""

import numpy as np


def leaf_groups(
    a_offsets: np.ndarray, b_offsets: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find all shared boundaries by divide and conquer, and return their indices in `a_offsets` and `b_offsets`.

    `anchors` are indices into `a_offsets` of boundaries known to be shared, such as the ends of texts. Each interval is
    split recursively at a shared boundary near its midpoint. An interval with no shared boundary inside it is a leaf.
    All intervals at the same depth are processed together, so each level takes only a few vectorized operations.
    """
    a_to_b = np.full(len(a_offsets), -1)
    a_to_b[anchors] = np.searchsorted(b_offsets, a_offsets[anchors])
    lows, highs = anchors[:-1], anchors[1:]
    while len(lows):
        splittable = np.flatnonzero(
            (highs - lows > 1) & (a_to_b[highs] - a_to_b[lows] > 1)
        )
        lows, highs = lows[splittable], highs[splittable]
        mids = (lows + highs) // 2
        a_idx, b_idx = _find_next_shared_boundary(
            a_offsets, b_offsets, mids, forwards=True
        )
        retry = np.flatnonzero(a_idx == highs)
        a_idx[retry], b_idx[retry] = _find_next_shared_boundary(
            a_offsets, b_offsets, mids[retry] - 1, forwards=False
        )
        a_to_b[a_idx] = b_idx
        split_idx = np.flatnonzero(a_idx > lows)
        lows = lows[split_idx]
        a_idx = a_idx[split_idx]
        highs = highs[split_idx]
        lows = np.column_stack([lows, a_idx]).ravel()
        highs = np.column_stack([a_idx, highs]).ravel()
    shared_idx = np.flatnonzero(a_to_b >= 0)
    return shared_idx, a_to_b[shared_idx]


def overlaps(
    a_offsets: np.ndarray, b_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of every pair of segments that overlap by at least one byte, in order."""
    start_flags = np.zeros(a_offsets[-1], np.uint8)
    start_flags[a_offsets[:-1]] = 1
    start_flags[b_offsets[:-1]] |= 2
    start_flags = start_flags[np.flatnonzero(start_flags > 0)]
    return (
        np.cumsum(start_flags & 1, dtype=np.int64) - 1,
        np.cumsum(start_flags >> 1, dtype=np.int64) - 1,
    )


def _find_next_shared_boundary(
    a_offsets: np.ndarray, b_offsets: np.ndarray, start_idx: np.ndarray, forwards: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Find the first shared boundary from each `start_idx` (inclusive), alternating binary searches on both sides."""

    def seek(offsets: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return (
            np.searchsorted(offsets, targets)
            if forwards
            else np.searchsorted(offsets, targets, "right") - 1
        )

    a_idx = start_idx.copy()
    b_idx = seek(b_offsets, a_offsets[start_idx])
    unmatched = np.flatnonzero(a_offsets[a_idx] != b_offsets[b_idx])
    while len(unmatched):
        a_idx[unmatched] = seek(a_offsets, b_offsets[b_idx[unmatched]])
        unmatched = unmatched[
            a_offsets[a_idx[unmatched]] != b_offsets[b_idx[unmatched]]
        ]
        b_idx[unmatched] = seek(b_offsets, a_offsets[a_idx[unmatched]])
        unmatched = unmatched[
            a_offsets[a_idx[unmatched]] != b_offsets[b_idx[unmatched]]
        ]
    return a_idx, b_idx
