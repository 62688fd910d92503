"""Tests for winnowing-based line deduplication against a reference that tracks every run of lines seen."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from bordereau.llm.documents import with_group_minimum
from bordereau.llm.line_dedup import dedup_lines, drop_repeated_lines, line_fingerprints
from bordereau.llm.words import WHITE_SPACE
from tests.llm.corpus import (
    row_multiset,
    documents,
    generate_prose,
    with_edge_case_rows,
    split_words,
)
from tests.support.compare import explain_plan, collect_sorted_rows, settings


def reference_dedup(rows, min_lines: int) -> Counter:
    seen, results = set(), {}
    for doc_id, text in sorted({row for row in rows if None not in row}):
        lines, removed = text.split("\n"), set()
        non_blank = [
            (i, line.strip(WHITE_SPACE))
            for i, line in enumerate(lines)
            if line.strip(WHITE_SPACE)
        ]
        for start in range(len(non_blank) - min_lines + 1):
            line_numbers, run = zip(*non_blank[start : start + min_lines])
            removed.update(
                range(line_numbers[0], line_numbers[-1] + 1) if run in seen else ()
            )
            seen.add(run)
        results[doc_id, text] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(removed)
    return Counter(
        (doc_id, *results.get((doc_id, text), (text, 0))) for doc_id, text in rows
    )


@pytest.mark.parametrize("min_lines", [1, 3, 5])
def test_removes_only_duplicate_runs_and_keeps_first_occurrence(spark, min_lines):
    rng = random.Random(min_lines)
    lines = ["", " \t", "a", " a\r", *map(str, range(60 // min_lines**2))]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 25))) for _ in range(60)]
    rows = with_edge_case_rows(
        list(zip(rng.sample(range(999), 90), texts + texts[:1] * 30))
    )
    assert row_multiset(
        dedup_lines(documents(spark, rows), min_lines),
        "doc_id",
        "text",
        "n_removed_lines",
    ) == reference_dedup(rows, min_lines)


def reference_dedup_all_runs(rows, min_lines: int, min_words: int) -> Counter:
    seen, results = set(), Counter()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank = [
            (i, line.strip(WHITE_SPACE))
            for i, line in enumerate(lines)
            if split_words(line)
        ]
        for start, stop in combinations(range(len(non_blank) + 1), 2):
            line_numbers, run = zip(*non_blank[start:stop])
            if run in seen and (
                len(run) >= min_lines or len(split_words(" ".join(run))) >= min_words
            ):
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(run)
        results[
            doc_id,
            "\n".join(line for i, line in enumerate(lines) if i not in removed),
            len(removed),
        ] += 1
    return results


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 4), (5, 6)])
def test_removes_short_duplicate_runs_that_meet_min_words(spark, min_lines, min_words):
    rng = random.Random(min_words)
    lines = [
        "",
        *map(str, range(12)),
        " a b\r",
        "c    d",
        "e\tf g",
        "h i j k",
        "l m \t n o p q r",
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 14))))
        for doc_id in rng.sample(range(999), 150)
    ]
    result_df = dedup_lines(documents(spark, rows), min_lines, min_words)
    assert row_multiset(
        result_df, "doc_id", "text", "n_removed_lines"
    ) == reference_dedup_all_runs(rows, min_lines, min_words)


def test_min_words_of_one_keeps_only_first_occurrence_of_each_line(spark):
    rng = random.Random(7)
    lines = ["", " \t"] * 20 + ["a b", " a b\r"] * 10 + [*map(str, range(200))]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(100)]
    rows = list(zip(rng.sample(range(999), 120), texts + texts[:20]))
    results = row_multiset(
        dedup_lines(documents(spark, rows), min_words=1),
        "doc_id",
        "text",
        "n_removed_lines",
    )
    assert results == reference_dedup_all_runs(rows, min_lines=1, min_words=1)
    retained_lines = [
        line.strip()
        for _, text, _ in results
        for line in text.split("\n")
        if line.strip()
    ]
    assert sorted(retained_lines) == sorted(
        {line.strip() for text in texts for line in text.split("\n")} - {""}
    )


def test_winnowing_finds_all_runs_with_fewer_fingerprints_before_single_line_dedup(
    spark,
):
    rng = random.Random(8)
    blocks = [
        "\n".join(f"{block}.{line}" for line in range(rng.randint(1, 4)))
        for block in range(150)
    ] + [""] * 10
    texts = ["\n".join(rng.choices(blocks, k=rng.randint(1, 6))) for _ in range(100)]
    rows = with_edge_case_rows(
        list(zip(rng.sample(range(999), 110), texts + texts[:10])), long_words=3000
    )
    docs_df = documents(spark, rows)
    non_blank_count = sum(bool(line) for text in texts for line in text.split("\n"))
    assert (
        line_fingerprints(documents(spark, [*enumerate(texts)]), 2, None).count()
        < 0.65 * non_blank_count
    )

    result_df = dedup_lines(docs_df, 2, None, single_lines=True)
    results = result_df.collect()
    removed_in_runs = Counter(
        (row.doc_id, row.n_removed_lines - row.n_single_lines) for row in results
    )
    assert removed_in_runs == Counter(
        (doc_id, n_removed)
        for doc_id, _, n_removed in reference_dedup(rows, 2).elements()
    )
    assert (
        sum(n_removed for _, n_removed in removed_in_runs)
        > 4 * sum(row.n_single_lines for row in results)
        > 0
    )
    assert Counter((row.doc_id, *split_words(row.text)) for row in results) == Counter(
        (doc_id, *split_words(text))
        for doc_id, text, _ in reference_dedup(rows, 1).elements()
    )
    assert not any(
        operator in explain_plan(result_df)
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_removes_duplicate_paragraph_with_adjacent_duplicate_short_lines(spark):
    line_50_words, line_49_words = (
        generate_prose(random.Random(n_words), n_words, per_line=n_words)
        for n_words in (50, 49)
    )
    original = f"{line_50_words}\nby Ann\n{line_49_words}"
    texts = [
        original,
        f"a\n{line_50_words}\nb",
        f"{line_50_words}\nby Ann\nc",
        f"d\n{line_49_words}",
        f"e\nby Ann\n{line_49_words}",
    ]
    assert collect_sorted_rows(
        dedup_lines(documents(spark, list(enumerate(texts)))), "doc_id", "text", "runs"
    ) == [
        (0, original, []),
        (1, "a\nb", [(1, 1, 0)]),
        (2, "c", [(0, 1, 0)]),
        (3, texts[3], []),
        (4, "e", [(1, 2, 0)]),
    ]


def test_matches_hand_computed_runs_without_python_udfs(spark):
    # Document 1 contains the first occurrence of each line a-d, but none of the duplicated runs.
    rows = [
        (1, "d\nc\nb\na"),
        (2, "a\nb\nc\nd"),
        (3, "x\na\n\nb\nc\nd\n\ny\nb\nc"),
        (4, "b\nc\nd"),
        (5, None),
    ]
    result_df = dedup_lines(documents(spark, rows))
    assert collect_sorted_rows(result_df) == [
        (1, "d\nc\nb\na", 4, 0, []),
        (2, "a\nb\nc\nd", 4, 0, []),
        (3, "x\n\ny", 10, 7, [(1, 5, 2), (8, 9, 2)]),
        (4, "", 3, 3, [(0, 2, 2)]),
        (5, None, 0, 0, []),
    ]
    assert collect_sorted_rows(
        dedup_lines(documents(spark, rows), min_lines=3, min_words=50)
    ) == [
        (1, "d\nc\nb\na", 4, 0, []),
        (2, "a\nb\nc\nd", 4, 0, []),
        (3, "x\n\ny\nb\nc", 10, 5, [(1, 5, 2)]),
        (4, "", 3, 3, [(0, 2, 2)]),
        (5, None, 0, 0, []),
    ]
    assert not any(
        operator in explain_plan(result_df)
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_deduplicating_large_document_preserves_other_columns(spark):
    docs_df = documents(spark, [(1, "".join(f"{i}\na\nb\nc\n" for i in range(40_000)))])
    (result,), (source,) = drop_repeated_lines(docs_df).collect(), docs_df.collect()
    assert result.asDict() == source.asDict() | {
        "text": "0\na\nb\nc\n" + "".join(f"{i}\n" for i in range(1, 40_000))
    }


@pytest.mark.parametrize("single_lines", [False, True])
def test_empty_input(spark, single_lines):
    assert dedup_lines(documents(spark, []), single_lines=single_lines).isEmpty()


def test_skewed_key_is_spread_across_partitions_without_aqe(spark):
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        skewed_df = spark.range(30_000).selectExpr(
            "id", "if(id % 3 = 2, -1, id) AS key"
        )
        results = (
            with_group_minimum(skewed_df, ["key"], "id")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert all(row.minimum == (2 if row.key == -1 else row.id) for row in results)
    assert max(Counter(row.task for row in results).values()) < 2 * 30_000 / 16
