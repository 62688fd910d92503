"""Tests for Baier's grouping and periodic run detection against brute-force references."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from bordereau.llm.lyndon import baier_groups, common_extensions, cubic_runs
from bordereau.llm.periodic_runs import collapse_runs, find_runs, word_runs
from bordereau.llm.words import WordBatch
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    row_multiset,
    documents,
    reference_periodic_runs,
    generate_prose,
    with_edge_case_rows,
    remove_runs,
    split_words,
)
from tests.support.compare import collect_sorted_rows

LETTERS = st.lists(st.integers(0, 2), max_size=40)


def generate_nested_repeats(rng: random.Random, depth: int = 3) -> list[str]:
    """Generate a word sequence of nested repetitions, each of which may end with a partial period."""
    if not depth or rng.random() < 0.2:
        return rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.randint(1, 4))
    pattern = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (pattern * 6)[: rng.randint(len(pattern), 5 * len(pattern))]


@given(LETTERS)
def test_baier_groups_match_longest_lyndon_words(letters):
    def is_lyndon(word: list[int]) -> bool:
        return all(word < word[start:] for start in range(1, len(word)))

    prefixes = (
        [letters[start:stop] for stop in range(start + 1, len(letters) + 1)]
        for start in range(len(letters))
    )
    lyndon_words = [
        tuple(max(filter(is_lyndon, candidates), key=len)) for candidates in prefixes
    ]
    lengths, groups = baier_groups(letters)
    assert lengths == list(map(len, lyndon_words))
    assert (
        len(set(lyndon_words))
        == len(set(groups))
        == len(set(zip(lyndon_words, groups)))
    )


@given(LETTERS)
def test_common_extensions_stop_at_first_mismatch(letters):
    left_starts, right_starts = np.triu_indices(len(letters) + 1, 1)
    match_masks = (
        [a == b for a, b in zip(letters[i:], letters[j:])]
        for i, j in zip(left_starts, right_starts)
    )
    assert common_extensions(np.array(letters), left_starts, right_starts).tolist() == [
        [*mask, False].index(False) for mask in match_masks
    ]


@pytest.mark.parametrize(
    ("min_words", "min_periods"), [(24, 3), (1, 3), (7, 3), (10, 4)]
)
def test_finds_all_runs_without_crossing_document_boundaries(min_words, min_periods):
    rng = random.Random(min_words)
    texts = [
        sum(
            (
                generate_nested_repeats(rng, rng.randint(0, 3))
                for _ in range(rng.randint(0, 3))
            ),
            [],
        )
        for _ in range(300)
    ]
    texts += [
        ["a"] * 23,
        ["a"] * 24,
        ["a"] * 24,
        [*"abcdefgh"] * 3,
        ([*"abcdefghi"] * 3)[1:],
    ]
    batch = WordBatch.of(pa.array(map(" ".join, texts)))
    expected = [
        [offset + start, period, length]
        for offset, text in zip(batch.offsets.tolist(), texts)
        for start, length, period in reference_periodic_runs(
            text, min_words, min_periods
        )
    ]
    assert (
        len(expected) > 100
        and word_runs(batch, min_words, min_periods).tolist() == expected
    )


def test_cubic_runs_on_self_similar_strings():
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 4000:
        previous, fibonacci = fibonacci, fibonacci + previous
    for letters in (
        fibonacci,
        ([0, 1] * 700 + [0]) * 3,
        [i.bit_count() % 2 for i in range(2048)],
    ):
        assert cubic_runs(np.array(letters))[:, [0, 2, 1]].tolist() == list(
            map(list, reference_periodic_runs(letters, 1, 3))
        )
    assert cubic_runs(np.zeros(300_000, np.int64)).tolist() == [[0, 1, 300_000]]


def test_collapsing_runs_preserves_surrounding_whitespace_and_other_columns(spark):
    docs_df = documents(
        spark,
        [
            (1, f" Title\n\nIt\tsaid {'no  more\n' * 20}The end. \n"),
            (2, None),
            (3, "a\n\nb "),
        ],
    )
    assert collect_sorted_rows(find_runs(docs_df)) == [
        (
            1,
            45,
            [(3, 40, 2)],
            (3, 40, 2),
            38,
            " Title\n\nIt\tsaid no  more\nThe end. \n",
        ),
        (2, 0, [], None, 0, None),
        (3, 2, [], None, 0, "a\n\nb "),
    ]
    collapsed_df = collapse_runs(docs_df)
    assert collapsed_df.dtypes == docs_df.dtypes and set(
        row_multiset(collapsed_df, *CONFLICTING_COLUMNS)
    ) == {tuple(CONFLICTING_COLUMNS)}
    assert row_multiset(collapsed_df, "doc_id", "text") == row_multiset(
        find_runs(docs_df), "doc_id", "text"
    )


def test_edge_case_rows_and_tie_breaking(spark):
    rng = random.Random(3)
    texts = [
        "a b " * 12 + "x " + "c d e " * 12,
        f"{generate_prose(rng, 900)} " * 4,
        "w " * 30 + " " * 200_000,
    ]
    rows = with_edge_case_rows(
        list(
            enumerate(
                texts + [" ".join(generate_nested_repeats(rng)) for _ in range(30)]
            )
        ),
        long_words=20_000,
    )
    expected = Counter()
    for doc_id, text in rows:
        runs = reference_periodic_runs(split_words(text))
        most_repeated_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
        expected[
            doc_id,
            tuple(runs),
            most_repeated_run,
            *remove_runs(split_words(text), runs),
        ] += 1
    results = find_runs(documents(spark, rows)).collect()
    assert (
        Counter(
            (row.doc_id, tuple(row.runs), row.strongest, *split_words(row.text))
            for row in results
        )
        == expected
    )
    assert all(
        row.n_words - row.n_removed == len(split_words(row.text)) for row in results
    )
    assert find_runs(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="min_periods"):
        find_runs(documents(spark, []), min_periods=2)
