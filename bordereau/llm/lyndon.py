"""Find runs (maximal repetitions) in a string using Lyndon arrays (Baier, 2016; Bannai et al., 2017)."""

from operator import itemgetter

import numpy as np

from bordereau.llm.arrays import lengths_to_offsets, concat_ranges


def baier_groups(symbols: list[int]) -> tuple[list[int], list[int]]:
    """Return the length and group of the longest Lyndon word at each position (phase one of Baier's suffix sort).

    Positions are initially grouped by symbol, a non-negative integer. Groups are processed in descending order. Each
    member's word is appended to that of the nearest unprocessed position on its left, and positions extended equally
    move to a new group just above their old one. Two positions end in one group if and only if their words are equal.
    """
    alphabet_size = max(symbols, default=-1) + 1
    members: list = [[] for _ in range(alphabet_size + 1)]
    for pos, symbol in enumerate(symbols):
        members[symbol].append(pos)
    prev_group = list(range(-1, alphabet_size))
    next_group = list(range(1, alphabet_size + 2))
    lengths = [1] * len(symbols)
    groups = list(symbols)
    prev_unprocessed = list(range(-1, len(symbols)))

    group = alphabet_size
    while (group := prev_group[group]) >= 0:
        extensions: dict[int, int] = {}
        for pos in members[group]:
            if groups[pos] == group:
                parent = prev_unprocessed[pos + lengths[pos]] = prev_unprocessed[pos]
                extensions[parent] = extensions.get(parent, 0) + lengths[pos]
        extensions.pop(-1, None)
        members[group], subgroups = None, {}
        # Positions extended by more copies of the word sort higher, so split them off first.
        for parent, extension in sorted(
            extensions.items(), key=itemgetter(1), reverse=True
        ):
            old_group = groups[parent]
            if (new_group := subgroups.get((old_group, extension))) is None:
                new_group = subgroups[old_group, extension] = len(members)
                members.append([])
                prev_group.append(old_group)
                next_group.append(next_group[old_group])
                prev_group[next_group[old_group]] = new_group
                next_group[old_group] = new_group
            members[new_group].append(parent)
            groups[parent] = new_group
            lengths[parent] += extension
    return lengths, groups


def common_extensions(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common extension (LCE) of each pair of positions, comparing blocks of doubling size."""
    lengths = np.zeros(len(right), np.int64)
    active = np.flatnonzero(right < len(symbols))
    block_size = 2
    while len(active):
        left_pos = left[active] + lengths[active]
        right_pos = right[active] + lengths[active]
        sizes = np.minimum(block_size, len(symbols) - right_pos)
        offsets = lengths_to_offsets(sizes)
        mismatches = np.append(
            np.flatnonzero(
                symbols[concat_ranges(left_pos, sizes)]
                != symbols[concat_ranges(right_pos, sizes)]
            ),
            offsets[-1],
        )
        n_matched = np.minimum(
            mismatches[np.searchsorted(mismatches, offsets[:-1])] - offsets[:-1], sizes
        )
        lengths[active] += n_matched
        active = active[n_matched == block_size]
        block_size = 2 * block_size
    return lengths


def cubic_runs(symbols: np.ndarray) -> np.ndarray:
    """Return sorted (start, period, length) rows for the runs whose length is at least three times their period.

    Under one of the two alphabet orderings, a run's Lyndon roots are the longest Lyndon words at their positions.
    A cubic run contains two consecutive full roots, which `baier_groups` assigns to the same group. Only the first
    root is extended, so a string of length `n` takes O(n log n) comparisons regardless of how repetitive it is.
    """
    results, n = [], len(symbols)
    for ranks in (symbols, symbols.max(initial=0) - symbols):
        lengths, groups = (
            np.array(values, np.int64) for values in baier_groups(ranks.tolist())
        )
        square_starts = np.flatnonzero(
            groups == np.append(groups, -1)[np.arange(n) + lengths]
        )
        roots = np.setdiff1d(square_starts, square_starts + lengths[square_starts])
        periods = lengths[roots]
        forward_lce = common_extensions(symbols, roots, roots + periods)
        backward_lce = common_extensions(symbols[::-1], n - roots - periods, n - roots)
        runs = np.column_stack(
            [roots - backward_lce, periods, backward_lce + periods + forward_lce]
        )
        results.append(runs[backward_lce + forward_lce >= 2 * periods])
    return np.unique(np.concatenate(results), axis=0)
