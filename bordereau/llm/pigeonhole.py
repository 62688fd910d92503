"""Approximate matching by pigeonhole filtering: split items into pieces, find exact piece matches, and verify them.

If an item with at most k edits is split into k + 1 pieces, at least one piece matches exactly. Any split works, so
the boundaries are chosen to make the pieces rare. Characters that are predictable from other items, such as a shared
question stem, get a near-zero weight, and each item is split into pieces of equal weight.

Verification is hierarchical: a hit is checked on its pair of pieces and then on progressively larger groups, where a
group of n pieces allows n - 1 errors (Navarro and Baeza-Yates, 1999). Identical pairs are deduplicated into one
*probe*, which is verified once regardless of how many items share it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from bordereau.llm.arrays import (
    chunk_ranges,
    code_points,
    lengths_to_offsets,
    owners,
    find_sorted_indices,
    concat_ranges,
)
from bordereau.llm.edit_distance import Slices, least_distances

# A piece is looked up by its seed: the whole piece, or its rarest substring if the piece is long.
MAX_SEED = 32
# A probe extends at most this many characters to either side of its seed, and allows at most two errors.
_PROBE_REACH = 14
CONTEXT = _PROBE_REACH + 2

# Each character is predicted from the previous seven. It gets full weight if the total surprisal of the last four
# reaches this many nats.
_ORDER, _RECENT, _ENOUGH_NATS = 7, 4, 2.0
_UNSEEN_PROBABILITY = 1 / 8
_FULL_WEIGHT = 256

_HASH_BASE = 0x9E3779B97F4A7C15
_BATCH_SIZE = 1 << 16


def normalized(text: str) -> str:
    """Lowercase the text, collapse each whitespace run to a single space, and trim both ends."""
    return " ".join(text.lower().split())


def allowed_errors(lengths: np.ndarray, error_rate: float) -> np.ndarray:
    """Return the maximum edit distance for each length: `length * error_rate` rounded down, at most `length - 1`."""
    return np.minimum(lengths * error_rate + 1e-9, lengths - 1).astype(np.int64)


class _PolynomialHashes:
    """Polynomial hashes of arbitrary substrings. A collision only adds a false-positive candidate."""

    def __init__(self, chars: np.ndarray):
        powers, inverses = (
            np.cumprod(np.full(len(chars), pow(_HASH_BASE, n, 2**64), np.uint64))
            for n in (1, -1)
        )
        self._sums = lengths_to_offsets(
            (powers * (chars + 1).astype(np.uint64)).view(np.int64)
        )
        self._scales = (inverses * 0xBF58476D1CE4E5B9).view(np.int64)

    def at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self._sums[starts + lengths] - self._sums[starts]) * self._scales[
            starts
        ]

    def everywhere(self, length: int) -> np.ndarray:
        sums = self._sums[length:] - self._sums[:-length]
        return sums * self._scales[: len(sums)]


def hash_ngrams(texts: Sequence[str]) -> np.ndarray:
    """Return two rows of n-gram hashes: each character's preceding context, and that context plus the character."""
    lengths = np.array([len(text) for text in texts], np.int64)
    hashes = _PolynomialHashes(
        code_points("".join("\n" * _ORDER + text for text in texts))
    )
    starts = concat_ranges(lengths_to_offsets(lengths + _ORDER)[:-1], lengths)
    return np.stack([hashes.at(starts, _ORDER), hashes.at(starts, _ORDER + 1)])


class Pieces:
    """Splits non-empty, `normalized` items into pieces. Positions are character offsets into the concatenated items.

    `common` holds a benchmark's frequent `hash_ngrams` values in ascending order, and their counts. By default, these
    are computed from `texts`.
    """

    def __init__(
        self,
        texts: Sequence[str],
        error_rate: float,
        common: Sequence[np.ndarray] | None = None,
    ):
        self.items = Slices.of(texts)
        self._joined = "".join(texts)
        self._firsts = lengths_to_offsets(
            allowed_errors(self.items.lengths, error_rate) + 1
        )
        self._counts, self.owners = np.diff(self._firsts), owners(self._firsts)
        cum_weight = lengths_to_offsets(
            self._weights(_novelty(self.items, hash_ngrams(texts), common))
        )
        base = cum_weight[self.items.starts]
        total = cum_weight[self.items.stops] - cum_weight[self.items.starts]
        piece_ranks = np.arange(len(self.owners)) - self._firsts[self.owners]
        target_weights = (
            base[self.owners]
            + total[self.owners] * piece_ranks // self._counts[self.owners]
        )
        self.cuts = np.append(
            np.searchsorted(cum_weight, target_weights), len(self._joined)
        )

        # Each distinct seed length costs another pass over the corpus.
        max_seed_length = (
            min(round(1.2 / error_rate), MAX_SEED) if error_rate else MAX_SEED
        )
        self.seed_lengths = np.minimum(np.diff(self.cuts), max_seed_length)
        window_offsets = lengths_to_offsets(np.diff(self.cuts) - self.seed_lengths + 1)
        starts = concat_ranges(self.cuts[:-1], np.diff(window_offsets))
        piece_idx = owners(window_offsets)
        weight_order = np.lexsort(
            [
                cum_weight[starts] - cum_weight[starts + self.seed_lengths[piece_idx]],
                piece_idx,
            ]
        )
        self.seed_starts = starts[weight_order[window_offsets[:-1]]]
        self.seeds = _PolynomialHashes(self.items.letters).at(
            self.seed_starts, self.seed_lengths
        )

    def group(self, pieces: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece index range of each piece's group. Level 0 has pairs; the last level has whole items."""
        offsets = self._firsts[self.owners[pieces]]
        counts = self._counts[self.owners[pieces]]
        n_pairs = np.maximum(counts // 2, 1)
        n_groups = np.minimum(
            1 << np.maximum(np.frexp(n_pairs - 1)[1].astype(np.int64) - level, 0),
            n_pairs,
        )
        group_idx = (
            np.minimum((pieces - offsets) // 2, n_pairs - 1) * n_groups // n_pairs
        )
        start, stop = (
            -(-idx * n_pairs // n_groups) * 2 for idx in (group_idx, group_idx + 1)
        )
        return offsets + start, offsets + np.where(
            group_idx + 1 == n_groups, counts, stop
        )

    def probes(self) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Return each piece's probe text, the seed's offset within it, and the probe's maximum edit distance."""
        first, end = self.group(np.arange(len(self.owners)), 0)
        starts = np.maximum(self.cuts[first], self.seed_starts - _PROBE_REACH)
        stops = np.minimum(
            self.cuts[end], self.seed_starts + self.seed_lengths + _PROBE_REACH
        )
        probe_texts = [
            self._joined[start:stop]
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        return probe_texts, self.seed_starts - starts, end - first - 1

    def _weights(self, novelty: np.ndarray) -> np.ndarray:
        """Return character weights, boosted as needed to keep an item's pieces at least half their mean length."""
        lengths = self.items.lengths
        weights = np.ceil(novelty * _FULL_WEIGHT).astype(np.int64)
        total = np.diff(lengths_to_offsets(weights)[lengths_to_offsets(lengths)])
        deficit = np.maximum(
            _FULL_WEIGHT * np.maximum(lengths // 2, self._counts) - total, 0
        )
        boost = np.repeat(
            deficit / np.maximum(_FULL_WEIGHT * lengths - total, 1), lengths
        )
        return weights + np.ceil((_FULL_WEIGHT - weights) * boost).astype(np.int64)


def _novelty(
    items: Slices, ngrams: np.ndarray, common: Sequence[np.ndarray] | None
) -> np.ndarray:
    """Score each character from 0 to 1 by the surprisal of its trailing window, given the rest of the benchmark."""
    vocab, counts = np.unique_counts(ngrams) if common is None else common
    n_context, n_ngram = (
        np.append(counts, 1)[find_sorted_indices(vocab, ngrams.ravel())].reshape(
            ngrams.shape
        )
        - 1
    )
    cum_nats = np.append(
        0,
        np.cumsum(
            np.maximum(np.log((n_context + 1) / (n_ngram + _UNSEEN_PROBABILITY)), 0)
        ),
    )
    window_starts = np.maximum(
        np.arange(1, len(cum_nats)) - _RECENT, np.repeat(items.starts, items.lengths)
    )
    return np.clip((cum_nats[1:] - cum_nats[window_starts]) / _ENOUGH_NATS, 0, 1)


class SeedFilter:
    """A Bloom filter of seeds. Its size in bytes is a power of two, and a seed's high bits are its bit index."""

    def __init__(self, bits: np.ndarray, lengths: Sequence[int]):
        self._bits = bits
        self._lengths = lengths
        self._shift = 62 - len(bits).bit_length()

    @staticmethod
    def address_bits(n_seeds: int) -> int:
        """Return the width of a bit index: enough for 256 bits per seed, with the filter capped at 16 MB."""
        return min(n_seeds.bit_length() + 8, 27)

    @classmethod
    def of(cls, pieces: Pieces) -> SeedFilter:
        width = cls.address_bits(len(pieces.seeds))
        bits = np.zeros(1 << width - 3, np.uint8)
        bit_idx = pieces.seeds.view(np.uint64) >> 64 - width
        np.bitwise_or.at(bits, bit_idx >> 3, (1 << (bit_idx & 7)).astype(np.uint8))
        return cls(bits, np.unique(pieces.seed_lengths).tolist())

    def hits(
        self, texts: Slices
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text index, position, length and hash of every possible seed match, in bounded-size batches."""
        batch = []
        for start in range(0, len(texts.letters), _BATCH_SIZE):
            hashes = _PolynomialHashes(
                texts.letters[start : start + _BATCH_SIZE + MAX_SEED]
            )
            for length in self._lengths:
                seeds = hashes.everywhere(length)[:_BATCH_SIZE]
                filter_bytes = self._bits.take(
                    (seeds.view(np.uint64) >> self._shift + 3).view(np.int64)
                )
                positions = np.flatnonzero(filter_bytes != 0)
                positions = positions[
                    filter_bytes[positions] >> (seeds[positions] >> self._shift & 7) & 1
                    == 1
                ]
                batch.append(
                    np.stack(
                        [
                            start + positions,
                            np.full(len(positions), length),
                            seeds[positions],
                        ]
                    )
                )
            if batch and (
                start + _BATCH_SIZE >= len(texts.letters)
                or sum(x.shape[1] for x in batch) > _BATCH_SIZE
            ):
                (positions, lengths, seeds), batch = np.hstack(batch), []
                text_idx = np.searchsorted(texts.stops, positions, "right")
                in_bounds = positions + lengths <= texts.stops[text_idx]
                yield text_idx[in_bounds], positions[in_bounds], lengths[
                    in_bounds
                ], seeds[in_bounds]


class PieceIndex:
    """An approximate-match index over (item id, text) pairs, which must fit in a worker's memory."""

    def __init__(self, items: list[tuple[int | None, str]], error_rate: float):
        ids_by_text = defaultdict(dict)
        for item_id, text in items:
            ids_by_text[normalized(text)][item_id] = None
        ids_by_text.pop("", None)
        self._ids = list(ids_by_text.values())
        self._pieces = Pieces(list(ids_by_text), error_rate)
        self._filter = SeedFilter.of(self._pieces)

        # Sort the pieces by seed and probe, then deduplicate the probes by taking the first piece of each.
        probe_texts, seed_offsets, errors = self._pieces.probes()
        codes: dict[str, int] = {}
        keys = np.array(
            [
                [codes.setdefault(text, len(codes)) for text in probe_texts],
                seed_offsets,
                errors,
            ],
            np.int64,
        )
        keys = np.vstack([keys, self._pieces.seeds])
        self._by_probe = np.lexsort(keys)
        run_starts = np.flatnonzero(
            np.diff(keys[:, self._by_probe], prepend=-1).any(axis=0)
        )
        self._probe_offsets, first_pieces = (
            np.append(run_starts, len(probe_texts)),
            self._by_probe[run_starts],
        )
        self._probes = Slices.of(
            [probe_texts[piece] for piece in first_pieces.tolist()]
        )
        _, self._leads, self._errors, self._seeds = keys[:, first_pieces]

    def search(self, text: str) -> list[tuple[int | None, int]]:
        """Return the id and minimum edit distance of each item found in `text`."""
        return self.search_all([text])[0]

    def search_all(self, texts: Sequence[str]) -> list[list[tuple[int | None, int]]]:
        """Run `search` on a batch of texts, vectorizing each step across the batch."""
        corpus = Slices.of(list(map(normalized, texts)))
        matches = [{} for _ in texts]
        for candidates in self._candidates(corpus):
            for text_idx, item, distance in self._verified(corpus, *candidates):
                matches[text_idx][item] = min(
                    distance, matches[text_idx].get(item, distance)
                )
        return [
            [(item_id, best[item]) for item in best for item_id in self._ids[item]]
            for best in matches
        ]

    def _candidates(
        self, corpus: Slices
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text index, piece index and item-to-text position shift of the hits whose probe matches."""
        for texts, positions, _, seeds in self._filter.hits(corpus):
            for hits, probes in _expand_ranges(
                *(
                    np.searchsorted(self._seeds, seeds, side)
                    for side in ("left", "right")
                )
            ):
                starts = positions[hits] - self._leads[probes]
                errors = self._errors[probes]
                patterns = self._probes[probes]
                windows = corpus[texts[hits]].within(
                    starts - errors, starts + patterns.lengths + errors
                )
                passed = least_distances(patterns, windows) <= errors
                hits, probes = hits[passed], probes[passed]
                for hit_idx, sorted_idx in _expand_ranges(
                    self._probe_offsets[probes], self._probe_offsets[probes + 1]
                ):
                    pieces = self._by_probe[sorted_idx]
                    yield texts[hits[hit_idx]], pieces, positions[
                        hits[hit_idx]
                    ] - self._pieces.seed_starts[pieces]

    def _verified(
        self, corpus: Slices, texts: np.ndarray, pieces: np.ndarray, shifts: np.ndarray
    ) -> Iterator[list]:
        """Yield the text index, item index and edit distance of candidates within the error budget at every level."""
        lows, highs, level, boundaries = shifts, shifts, 0, self._pieces.cuts
        while len(texts):
            first, end = self._pieces.group(pieces, level := level + 1)
            # Merge nearby hits of the same group and verify them once, to keep repetitive text cheap.
            keys = np.stack(
                [lows // (boundaries[end] - boundaries[first]), first, texts]
            )
            order = np.lexsort(keys)
            run_starts = np.flatnonzero(np.diff(keys[:, order], prepend=-1).any(axis=0))
            lows, highs = np.minimum.reduceat(
                lows[order], run_starts
            ), np.maximum.reduceat(highs[order], run_starts)
            texts, first, end = (
                values[order[run_starts]] for values in (texts, first, end)
            )

            errors = end - first - 1
            items = self._pieces.owners[first]
            patterns = Slices(
                self._pieces.items.letters, boundaries[first], boundaries[end]
            )
            windows = corpus[texts].within(
                lows + patterns.starts - errors, highs + patterns.stops + errors
            )
            distances = least_distances(patterns, windows)
            passed, is_full_item = (
                distances <= errors,
                patterns.lengths == self._pieces.items[items].lengths,
            )
            yield from np.column_stack([texts, items, distances])[
                passed & is_full_item
            ].tolist()
            texts, pieces, lows, highs = (
                values[passed & ~is_full_item] for values in (texts, first, lows, highs)
            )


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Explode the ranges into parallel arrays of range index and value, in bounded-size batches."""
    for low, high in chunk_ranges(stops - starts, _BATCH_SIZE):
        sizes = stops[low:high] - starts[low:high]
        yield np.repeat(np.arange(low, high), sizes), concat_ranges(
            starts[low:high], sizes
        )
