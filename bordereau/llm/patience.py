"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return (`text` index, `template` index) pairs of matching words, increasing in both indices.

    Words that are unique in both sequences serve as anchors, and their longest increasing subsequence is kept. Each
    gap between anchors is aligned the same way, since more words are unique within it. A gap without anchors falls
    back to matching its common prefix and suffix, which may make other words unique.
    """
    aligned = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        lower, upper = gaps.pop()
        text_range, template_range = range(lower[0] + 1, upper[0]), range(
            lower[1] + 1, upper[1]
        )
        if text_range and template_range:
            template_indices = _unique_words(template, template_range)
            anchors = [
                (idx, template_indices[word])
                for word, idx in _unique_words(text, text_range).items()
                if word in template_indices
            ]
            if matches := longest_increasing(anchors) or _match_prefix_and_suffix(
                text, template, text_range, template_range
            ):
                aligned += matches
                gaps += pairwise([lower, *matches, upper])
    return sorted(aligned)


def longest_increasing(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest increasing subsequence of `pairs` by second element, using patience sorting."""
    pile_tops: list[int] = []
    piles: list[tuple] = []
    for pair in pairs:
        pile_idx = bisect_left(pile_tops, pair[1])
        pile_tops[pile_idx : pile_idx + 1], piles[pile_idx : pile_idx + 1] = [
            pair[1]
        ], [(pair, piles[pile_idx - 1] if pile_idx else None)]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_words(words: Sequence[str], indices: range) -> dict[str, int]:
    seen: dict[str, int | None] = {}
    for idx in indices:
        seen[words[idx]] = None if words[idx] in seen else idx
    return {word: idx for word, idx in seen.items() if idx is not None}


def _match_prefix_and_suffix(
    text: Sequence[str],
    template: Sequence[str],
    text_range: range,
    template_range: range,
) -> list[Pair]:
    prefix_len = suffix_len = 0
    max_len = min(len(text_range), len(template_range))
    while (
        prefix_len < max_len
        and text[text_range[prefix_len]] == template[template_range[prefix_len]]
    ):
        prefix_len += 1
    while (
        prefix_len + suffix_len < max_len
        and text[text_range[-1 - suffix_len]]
        == template[template_range[-1 - suffix_len]]
    ):
        suffix_len += 1
    return [
        (text_range[idx], template_range[idx])
        for idx in (*range(prefix_len), *range(-suffix_len, 0))
    ]
