"""Tests for pigeonhole matching against a dynamic programming edit distance reference."""

import random
import string
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bordereau.llm import pigeonhole, presets
from bordereau.llm.decontamination import (
    BLOCK_CHARS,
    drop_contaminated,
    find_contamination,
)
from bordereau.llm.edit_distance import Slices, least_distances
from bordereau.llm.pigeonhole import PieceIndex, Pieces
from tests.llm.corpus import (
    row_multiset,
    documents,
    generate_prose,
    with_edge_case_rows,
)
from tests.support.compare import create_df, collect_sorted_rows
from tests.support.extracts import supplied

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_STEM = "which of the following statements is true about"


def reference_edit_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def words(
    rng: random.Random, count: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(count)
    )


def add_typos(rng: random.Random, text: str, max_edits: int) -> str:
    """Return the text with up to `max_edits` synthetic typos."""
    chars = list(text)
    for _ in range(max_edits):
        pos = rng.randint(0, len(chars))
        chars[pos : pos + rng.randint(0, 1)] = "#" * rng.randint(0, 1)
    return "".join(chars)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.text("abé", max_size=90), st.text("abéc", max_size=120))),
    st.text("ab", max_size=3),
)
def test_bit_parallel_edit_distance_matches_reference(pairs, padding):
    padded = Slices.of([padding + pattern + padding for pattern, _ in pairs])
    texts = Slices.of([t for _, t in pairs])
    patterns = padded.within(padded.starts + len(padding), padded.stops - len(padding))
    assert least_distances(patterns, texts).tolist() == [
        reference_edit_distance(*pair) for pair in pairs
    ]


def test_candidate_filters_have_no_false_negatives():
    rng, match_count = random.Random(1), 0
    for _ in range(250):
        error_rate, alphabet = rng.choice([0, 0.1, 0.25]), rng.choice(["ab", "abcdef"])
        items = ["".join(rng.choices(alphabet, k=rng.randint(1, 50))) for _ in range(2)]
        edited = list(items[0])
        for _ in range(rng.randint(0, 6)):
            pos = rng.randint(0, len(edited))
            edited[pos : pos + rng.randint(0, 1)] = rng.choices(
                alphabet, k=rng.randint(0, 1)
            )
        text = "".join(
            [
                *rng.choices(alphabet, k=rng.choice([0, 90])),
                *edited,
                *rng.choices(alphabet, k=9),
            ]
        )
        distances = enumerate(reference_edit_distance(item, text) for item in items)
        expected = [
            (item_id, distance)
            for item_id, distance in distances
            if distance <= len(items[item_id]) * error_rate
        ]
        assert (
            sorted(PieceIndex(list(enumerate(items)), error_rate).search(text))
            == expected
        )
        match_count += len(expected)
    assert match_count > 100


def test_candidate_count_stays_bounded_when_items_share_a_prefix(monkeypatch):
    rng, candidate_counts = random.Random(3), []
    items = [f"{QUESTION_STEM} {words(rng, 12)}" for _ in range(5000)]
    clean_text = " ".join(
        f"{QUESTION_STEM} {words(rng, 26, string.digits)}" for _ in range(20)
    )
    pieces = Pieces(items, 0.1)
    assert (
        pieces.seed_starts + pieces.seed_lengths - pieces.items.starts[pieces.owners]
    ).min() > len(QUESTION_STEM)

    def least_distances_spy(patterns: Slices, texts: Slices):
        candidate_counts.append(len(patterns.starts))
        return least_distances(patterns, texts)

    monkeypatch.setattr(pigeonhole, "least_distances", least_distances_spy)
    for item_count in (100, 5000):
        index = PieceIndex(list(enumerate(items[:item_count])), 0.1)
        candidate_counts.clear()
        assert index.search(clean_text) == [] and sum(candidate_counts) <= 20
        assert [
            item_id
            for item_id, _ in index.search(
                f"{clean_text} {add_typos(rng, items[7], 9)}"
            )
        ] == [7]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_multi_block_benchmark_join_scans_documents_once(spark):
    rng = random.Random(4)
    rows_read = spark.sparkContext.accumulator(0)
    # With suffixes this short, some pieces fall within the question stem, which every document contains.
    items = [f"{QUESTION_STEM} {words(rng, rng.randint(2, 14))}" for _ in range(25)] + [
        "ok",
        "yes, quite",
    ]
    texts = [
        f"{QUESTION_STEM} {add_typos(rng, rng.choice(items), rng.randint(0, 14))} {words(rng, 3)}"
        for _ in range(40)
    ]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = documents(spark, list(enumerate(texts)))
    docs_df = docs_df.mapInArrow(count_rows, docs_df.schema)
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    distances = (
        [reference_edit_distance(item, " ".join(text.split())) for item in items]
        for text in texts
    )
    expected = [
        [
            (i, distance)
            for i, distance in enumerate(row)
            if distance <= len(items[i]) // 10
        ]
        for row in distances
    ]
    assert collect_sorted_rows(
        find_contamination(docs_df, benchmark_df, block_chars=50), "doc_id", "matches"
    ) == [*enumerate(expected)]
    assert rows_read.value == len(texts) and 10 < sum(map(bool, expected)) < 40


@pytest.mark.parametrize("block_chars", [70, BLOCK_CHARS])
def test_finds_fuzzy_matches_in_edge_case_rows_for_any_block_size(spark, block_chars):
    rng = random.Random(2)
    item = "which river flows through the old town of bern, ok"
    items = [
        (1, item),
        (1, item),
        (None, generate_prose(rng, 12)),
        (3, None),
        (4, " \n"),
    ]
    # The item has 50 characters, so five edits are allowed. The typos are synthetic.
    five_edits, six_edits = (item.replace("h", "#", edits) for edits in (5, 6))
    texts = [
        f"x {item.upper()}".replace(" ", " \n"),
        generate_prose(rng, 50),
        five_edits,
        six_edits.replace("w", "#", 1),
        items[2][1],
    ]
    docs_df = documents(spark, with_edge_case_rows(list(enumerate(texts))))
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, items)

    results = find_contamination(
        docs_df, benchmark_df, block_chars=block_chars
    ).collect()
    flagged = Counter(
        (row.doc_id, *map(tuple, row.matches)) for row in results if row.contaminated
    )
    assert flagged == Counter(
        [(0, (1, 0)), (2, (1, 5)), (4, (None, 0)), (9100, (1, 0)), (None, (1, 0))]
    )
    assert len(results) == docs_df.count() and all(
        row.n_items == len(row.matches) for row in results
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, block_chars=block_chars)
    assert clean_df.dtypes == docs_df.dtypes
    assert row_multiset(docs_df, "doc_id", "key") - row_multiset(
        clean_df, "doc_id", "key"
    ) == Counter((row[0], "key") for row in flagged)


@pytest.mark.parametrize("block_chars", [-1, BLOCK_CHARS])
def test_empty_tables(spark, block_chars):
    empty_df = create_df(spark, BENCHMARK_SCHEMA, [])
    single_item_df = create_df(spark, BENCHMARK_SCHEMA, [(1, "text")])
    result_df = find_contamination(
        documents(spark, [(1, "text")]), empty_df, 0.1, block_chars
    )
    assert collect_sorted_rows(result_df) == [(1, False, 0, [])]
    assert find_contamination(
        documents(spark, []), single_item_df, 0.1, block_chars
    ).isEmpty()


def test_preset_flags_only_documents_containing_a_benchmark_item(spark):
    docs, items = (
        presets.read_table(spark, supplied("sf0.01"), name).collect()
        for name in ("documents", "benchmark")
    )
    expected_ids = [
        (doc.doc_id,) for doc in docs if any(item.text in doc.text for item in items)
    ]
    flagged_df = presets.benchmark_matches(spark, supplied("sf0.01")).where(
        "contaminated"
    )
    assert expected_ids and collect_sorted_rows(flagged_df, "doc_id") == expected_ids
