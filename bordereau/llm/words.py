"""Array representation of the words in a batch of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bordereau.llm.arrays import (
    binary_array,
    to_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
    is_duplicated,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
_SPACE = ord(" ")
_CHUNK_SIZE = 1 << 14


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, a bijection that distributes values uniformly."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, stored in a flat buffer.

    `data` holds all words in UTF-8, each followed by one space, so equal word sequences have identical bytes.
    `starts` holds each word's offset into `data`, and `offsets` holds each text's offset into the words.
    """

    data: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        raw, offsets = to_byte_buffers(
            pc.binary_join_element_wise(texts.cast(pa.large_binary()), empty, space)
        )
        is_whitespace = (raw == _SPACE) | (raw - ord("\t") <= ord("\r") - ord("\t"))
        keep_mask = ~is_whitespace
        ends = np.flatnonzero(keep_mask[:-1] & is_whitespace[1:]) + 1
        keep_mask[ends] = True
        data = raw[keep_mask]
        space_indices = np.flatnonzero(is_whitespace[keep_mask])
        data[space_indices] = _SPACE
        return cls(
            data,
            np.concatenate([[0], space_indices + 1]),
            np.searchsorted(ends, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def regrouped(self, offsets: np.ndarray) -> WordBatch:
        """Return the same words, with the texts between consecutive `offsets` concatenated."""
        return replace(self, offsets=self.offsets[offsets])

    def distinct(self) -> tuple[pa.Array, pa.Array]:
        """Return the distinct words, each with its trailing space, and every word's index into them."""
        encoded = binary_array(self.data, self.starts).dictionary_encode()
        return encoded.dictionary.view(pa.large_string()), encoded.indices

    def phrases(
        self, start_indices: np.ndarray, length: np.ndarray | int
    ) -> Iterator[bytes]:
        """Yield the `length` space-joined words at each of `start_indices`, built in chunks to limit memory use."""
        data = self.data.tobytes()
        starts = self.starts[start_indices]
        ends = self.starts[start_indices + length] - 1

        def extract_chunk(chunk: slice) -> list[bytes]:
            return [
                data[start:end]
                for start, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
            ]

        return chain.from_iterable(
            extract_chunk(slice(offset, offset + _CHUNK_SIZE))
            for offset in range(0, len(start_indices), _CHUNK_SIZE)
        )

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of every sliding window of `length` words within a text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )

    def running_hash(self) -> np.ndarray:
        """Return prefix sums of word hashes, whose differences are phrase hashes.

        Only each word's length and its first and last eight bytes are hashed, so different phrases can collide.
        """
        starts = self.starts[:-1]
        lengths = np.diff(self.starts)
        uint64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=1
        )
        n_bytes = np.minimum(lengths, 8)
        shift = (64 - 8 * n_bytes).astype(np.uint64)
        head = uint64_view[starts] << shift
        tail = uint64_view[starts + lengths - n_bytes] << shift
        hashes = mix64(
            head * 0x9E3779B97F4A7C15 + (tail >> 7) + lengths.view(np.uint64)
        )
        return lengths_to_offsets(hashes.view(np.int64)).view(np.uint64)

    def equal_windows(
        self, start_indices: np.ndarray, length: int, scope: np.ndarray | None = None
    ):
        """Group windows that have identical words and the same `scope`.

        Returns indices into `start_indices` and a group id for each. Windows with a unique hash are omitted.
        """
        scope = np.zeros_like(start_indices) if scope is None else scope
        prefix_hashes = self.running_hash()
        candidates = np.flatnonzero(
            is_duplicated(
                prefix_hashes[start_indices + length]
                - prefix_hashes[start_indices]
                + scope.view(np.uint64)
            )
        )
        phrases = pa.array(
            self.phrases(start_indices[candidates], length), pa.large_binary()
        )
        ranks = pc.rank(phrases, tiebreaker="dense").to_numpy().astype(np.int64)
        return candidates, scope[candidates] * len(candidates) + ranks - 1
