"""Byte pair encoding (BPE) of byte strings, by encoding chunks and concatenating them in a tree reduction.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent token pair
(Berglund and van der Merwe, 2023). Concatenating two encoded chunks therefore only requires re-encoding a window
around their boundary. The window expands until its first and last tokens match the chunks' existing tokens.
"""

import heapq
from collections.abc import Sequence
from itertools import batched, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from bordereau.llm.arrays import (
    binary_array,
    to_byte_buffers,
    take_and_concat,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)

# Word delimiter. This byte never occurs in valid UTF-8, and merges never cross it.
WORD_END = b"\xff"
LEAF_BYTES = 1024

_FIRST_WINDOW = 4
# Vectorized merging takes one pass per byte of the longest word, so longer words are merged individually.
_LOCKSTEP_MAX_BYTES = 48


class Merges:
    """BPE merge rules in priority order. Token IDs index into `spellings`, which starts with the 256 single bytes."""

    def __init__(self, pairs: Sequence[tuple[bytes, bytes]]):
        vocab = {bytes([byte]): byte for byte in range(256)}
        merge_ids = [
            [vocab.setdefault(token, len(vocab)) for token in (*pair, b"".join(pair))]
            for pair in pairs
        ]
        left, right, self._merged = np.array(merge_ids, np.int32).reshape(-1, 3).T
        self.spellings = pa.array(list(vocab), pa.large_binary())
        self._pairs = pd.Index(self._pair_keys(left, right))
        self._rank_of_pair = {
            pair: rank for rank, pair in enumerate(self._pairs.tolist())
        }

    def encode(
        self, strings: pa.Array, leaf_bytes: int = LEAF_BYTES
    ) -> list[np.ndarray]:
        """Tokenize each string by encoding all leaf chunks in one batch, then concatenating them level by level."""
        data, offsets = to_byte_buffers(strings)
        leaf_counts = np.maximum(-(-np.diff(offsets) // leaf_bytes), 1)
        leaf_starts = np.repeat(offsets[:-1], leaf_counts) + leaf_bytes * concat_ranges(
            np.zeros_like(leaf_counts), leaf_counts
        )
        leaves = self._encode_whole(data, np.append(leaf_starts, len(data)))
        return self.concatenate(
            [
                leaves[start:stop]
                for start, stop in pairwise(lengths_to_offsets(leaf_counts).tolist())
            ]
        )

    def concatenate(self, chunk_lists: list[list[np.ndarray]]) -> list[np.ndarray]:
        """Combine each string's consecutive encoded chunks into the token sequence of the whole string."""
        while chunk_pairs := [
            pair for chunks in chunk_lists for pair in zip(chunks[::2], chunks[1::2])
        ]:
            joined = iter(self._join(chunk_pairs))
            chunk_lists = [
                [
                    next(joined) if len(pair) == 2 else pair[0]
                    for pair in batched(chunks, 2)
                ]
                for chunks in chunk_lists
            ]
        return [chunks[0] for chunks in chunk_lists]

    def _join(
        self, chunk_pairs: list[tuple[np.ndarray, np.ndarray]]
    ) -> list[np.ndarray]:
        joined = {}
        windows = [
            (idx, _FIRST_WINDOW, _FIRST_WINDOW) for idx in range(len(chunk_pairs))
        ]
        while windows:
            sides = [
                side
                for idx, n_left, n_right in windows
                for side in (
                    chunk_pairs[idx][0][-n_left:],
                    chunk_pairs[idx][1][:n_right],
                )
            ]
            data, offsets = to_byte_buffers(self.spellings.take(np.concatenate(sides)))
            encoded = self._encode_whole(
                data, offsets[lengths_to_offsets(list(map(len, sides)))[::2]]
            )
            expanded_windows = []
            for (idx, n_left, n_right), window_tokens in zip(windows, encoded):
                left, right = chunk_pairs[idx]
                left_matches = n_left >= len(left) or window_tokens[0] == left[-n_left]
                right_matches = (
                    n_right >= len(right) or window_tokens[-1] == right[n_right - 1]
                )
                if left_matches and right_matches:
                    joined[idx] = np.concatenate(
                        [left[:-n_left], window_tokens, right[n_right:]]
                    )
                else:
                    expanded_windows.append(
                        (
                            idx,
                            n_left if left_matches else 4 * n_left,
                            n_right if right_matches else 4 * n_right,
                        )
                    )
            windows = expanded_windows
        return [joined[idx] for idx in range(len(chunk_pairs))]

    def _encode_whole(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Encode the strings delimited by `offsets` without chunking, merging each distinct word only once."""
        boundaries = np.concatenate([[True], data == ord(WORD_END)])
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        words = binary_array(data, boundaries).dictionary_encode()
        token_lists = take_and_concat(
            self._merge(*to_byte_buffers(words.dictionary)),
            words.indices,
            np.searchsorted(boundaries, offsets),
        )
        tokens = token_lists.values.to_numpy()
        return [
            tokens[start:stop]
            for start, stop in pairwise(token_lists.offsets.to_numpy().tolist())
        ]

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        tokens = data.astype(np.int32)
        counts = np.diff(offsets)
        for word_idx in np.flatnonzero(counts > _LOCKSTEP_MAX_BYTES):
            merged = self._merge_one(
                tokens[offsets[word_idx] : offsets[word_idx + 1]].tolist()
            )
            (
                tokens[offsets[word_idx] : offsets[word_idx] + len(merged)],
                counts[word_idx],
            ) = merged, len(merged)
        for word_indices, merged in self._merge_in_step(data.astype(np.int32), offsets):
            (
                tokens[offsets[word_indices, None] + np.arange(merged.shape[1])],
                counts[word_indices],
            ) = (merged, merged.shape[1])
        return list_array(
            tokens[concat_ranges(offsets[:-1], counts)], lengths_to_offsets(counts)
        )

    def _merge_in_step(self, symbols: np.ndarray, offsets: np.ndarray):
        """Merge short words in vectorized passes, yielding the indices and token matrix of fully merged words.

        Words with `width` tokens form a matrix. Each pass merges the highest-priority pair in every row, reducing
        the width by one. Words whose byte length equals the new width are then added for the next pass.
        """
        lengths = np.minimum(np.diff(offsets), _LOCKSTEP_MAX_BYTES + 1).astype(np.uint8)
        initial_ranks = self._ranks(symbols, np.roll(symbols, -1))
        word_indices = np.zeros(0, np.int64)
        tokens = symbols[:0]
        ranks = initial_ranks[:0]
        for width in range(
            min(int(lengths.max(initial=0)), _LOCKSTEP_MAX_BYTES), 0, -1
        ):
            new_indices = np.flatnonzero(lengths == width)
            positions = (offsets[new_indices, None] + np.arange(width)).ravel()
            word_indices = np.concatenate([word_indices, new_indices])
            tokens = np.concatenate([tokens, symbols[positions]])
            ranks = np.concatenate([ranks, initial_ranks[positions]])
            ranks[width - 1 :: width] = len(self._merged)
            best_pos = np.arange(0, len(ranks), width) + ranks.reshape(
                -1, width
            ).argmin(axis=1)
            can_merge = ranks[best_pos] < len(self._merged)
            yield word_indices[~can_merge], tokens.reshape(-1, width)[~can_merge]

            word_indices = word_indices[can_merge]
            best_pos = best_pos[can_merge]
            keep_mask = np.repeat(can_merge, width)
            tokens[best_pos], keep_mask[best_pos + 1] = (
                self._merged[ranks[best_pos]],
                False,
            )
            best_pos = np.arange(len(word_indices)) * (width - 1) + best_pos % width
            tokens = tokens[keep_mask]
            ranks = ranks[keep_mask]
            changed_pos = np.concatenate([best_pos - 1, best_pos])
            ranks[changed_pos] = self._ranks(
                tokens[changed_pos], tokens.take(changed_pos + 1, mode="wrap")
            )

    def _merge_one(self, tokens: list[int | None]) -> list[int]:
        """Merge one long word in O(n log n), using a min-heap of pairs and a doubly linked list of tokens."""
        vocab_size, tokens = len(self.spellings), [*tokens, None]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens) - 1))

        def get_rank(pos: int) -> int | None:
            if tokens[pos] is None or tokens[next_pos[pos]] is None:
                return None
            return self._rank_of_pair.get(
                tokens[pos] * vocab_size + tokens[next_pos[pos]]
            )

        heap = sorted(
            (rank, pos)
            for pos in range(len(tokens))
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank == get_rank(pos):
                removed_pos = next_pos[pos]
                tokens[pos], tokens[removed_pos] = int(self._merged[rank]), None
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := get_rank(changed_pos)) is not None:
                        heapq.heappush(heap, (rank, changed_pos))
        return [token for token in tokens if token is not None]

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * len(self.spellings) + right

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank. Pairs with no rule get -1, which wraps to the uint32 max and sorts last."""
        return self._pairs.get_indexer(self._pair_keys(left, right)).astype(np.uint32)
