"""Test super-k-mer substring deduplication against a reference that indexes every window."""

import hashlib
import random
from collections import Counter

import pytest

from bordereau.llm import presets
from bordereau.llm.substring_dedup import BUCKET_BYTES, dedup_substrings
from tests.llm.corpus import documents, generate_prose, with_edge_case_rows, split_words
from tests.support.compare import collect_sorted_rows
from tests.support.extracts import supplied


def reference_dedup(rows, window_words: int) -> list[tuple]:
    """Return (doc ID, word count, removed word count, space-joined remaining words) for each row."""
    first_doc_by_window, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0] or 0):
        words, removed_indices = split_words(text), set()
        for start in range(0 if doc_id is None else len(words) - window_words + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window_words]), doc_id
                )
                < doc_id
            ):
                removed_indices.update(range(start, start + window_words))
        results.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                " ".join(
                    word for i, word in enumerate(words) if i not in removed_indices
                ),
            )
        )
    return results


@pytest.mark.parametrize(
    ("length", "bucket_bytes"),
    [(13, BUCKET_BYTES), (13, 20), (1, BUCKET_BYTES), (4, 2000)],
)
def test_matches_reference_with_skew_duplicates_and_edge_cases(
    spark, length, bucket_bytes
):
    rng = random.Random(length)
    passage = split_words(generate_prose(rng, 60))
    texts = [
        f"{generate_prose(rng, 9)} {' '.join(passage[rng.randint(0, 50) :])}\t{generate_prose(rng, 5)}"
        for _ in range(600)
    ]
    # These two words have colliding hashes, so only a byte comparison distinguishes their windows.
    texts += [
        " ".join(rng.choices(["12345678x12345678", "12345678y12345678"], k=60))
        for _ in range(20)
    ]
    texts += [texts[0]] * 300 + ["the " * 500] * 2
    rows = with_edge_case_rows(
        list(zip(rng.sample(range(9000), len(texts)), texts)), long_words=10_000
    )
    result = dedup_substrings(documents(spark, rows), length, bucket_bytes).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in result
    )
    assert actual == Counter(reference_dedup(rows, length))


def test_detects_spans_in_original_text_and_preserves_whitespace(spark):
    rows = [(1, "a b c a b c"), (2, " x\na  b\tc d\n\ny"), (3, "b c d z A b c")]
    assert collect_sorted_rows(
        dedup_substrings(documents(spark, rows), window_words=3)
    ) == [
        (1, "a b c a b c", 6, 0, []),
        (2, " x\nd\n\ny", 6, 3, [(1, 4)]),
        (3, "z A b c", 7, 3, [(0, 3)]),
    ]


@pytest.mark.parametrize("rows", [[], [(1, "too short")]])
def test_input_without_full_window_is_unchanged(spark, rows):
    assert (
        collect_sorted_rows(dedup_substrings(documents(spark, rows)), "doc_id", "text")
        == rows
    )


def test_preset_returns_digests_of_deduplicated_text(spark):
    rows = collect_sorted_rows(
        presets.read_table(spark, supplied("sf0.01"), "documents"), "doc_id", "text"
    )
    expected = [
        (*fields, hashlib.sha256(deduped_text.encode()).hexdigest())
        for *fields, deduped_text in reference_dedup(rows, 13)
    ]
    assert (
        collect_sorted_rows(
            presets.deduplicated_word_digests(spark, supplied("sf0.01"))
        )
        == expected
    )
