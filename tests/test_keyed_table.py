"""Tests that KeyedTable upserts are correct, idempotent and avoid unnecessary rewrites."""

import random
from collections import Counter

import pytest

from bordereau.sources.keyed_table import KeyedTable, TableSpec
from tests.support.compare import create_df, explain_plan, collect_sorted_rows
from tests.support.stops import stopping_before_marker

WORD_COUNT_LAYOUT = TableSpec(
    keys={"word": "string"}, values={"uses": ("bigint", "sum(uses)")}
)


@pytest.fixture
def batch(spark):
    return lambda words: create_df(
        spark, WORD_COUNT_LAYOUT.schema, [(word, 1) for word in words]
    )


def list_batch_folders(table_dir):
    return sorted(path.name for path in table_dir.glob("batches_*"))


def test_upserts_aggregate_across_batches_and_compact_into_few_folders(
    spark, batch, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), WORD_COUNT_LAYOUT, retention_seconds=0)
    expected = Counter()
    rng = random.Random(1)
    assert table.read().collect() == []
    for batch_id in range(9):
        words = rng.choices(["a", "b", "c", "", None], k=rng.randrange(6))
        table.upsert(batch_id, batch(words))
        expected.update(words)
    assert (
        len(collect_sorted_rows(table.read())) == len(expected)
        and dict(collect_sorted_rows(table.read())) == expected
    )
    assert len(list_batch_folders(tmp_path)) < 4


def test_upsert_ignores_duplicate_and_stale_batches(spark, batch, tmp_path):
    for batch_id in (5, 5, 9, 5, 7):
        KeyedTable(spark, str(tmp_path), WORD_COUNT_LAYOUT).upsert(batch_id, batch("a"))
    assert collect_sorted_rows(
        KeyedTable(spark, str(tmp_path), WORD_COUNT_LAYOUT).read()
    ) == [("a", 2)]


def test_small_batches_do_not_rewrite_large_table(spark, batch, tmp_path):
    table = KeyedTable(spark, str(tmp_path), WORD_COUNT_LAYOUT, retention_seconds=0)
    table.upsert(
        0, spark.range(20_000).selectExpr("md5(string(id)) AS word", "1 AS uses")
    )
    for batch_id in range(1, 5):
        table.upsert(batch_id, batch("a"))
    assert list_batch_folders(tmp_path) == ["batches_0_0", "batches_1_4"]


def test_interrupted_upsert_or_compaction_leaves_rows_unchanged(spark, batch, tmp_path):
    table = KeyedTable(spark, str(tmp_path), WORD_COUNT_LAYOUT)
    table.upsert(0, batch("ab"))
    with stopping_before_marker("*/batches_1_1"):
        table.upsert(1, batch("bc"))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 1)]
    table.upsert(1, batch("bc"))
    with stopping_before_marker("*/batches_0_1"):
        table.compact()
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2), ("c", 1)]


def test_compaction_eliminates_shuffle_and_retains_folders_from_previous_runs(
    spark, batch, tmp_path
):
    KeyedTable(spark, str(tmp_path), WORD_COUNT_LAYOUT).upsert(0, batch("a"))
    table = KeyedTable(spark, str(tmp_path), WORD_COUNT_LAYOUT, retention_seconds=0)
    table.upsert(1, batch("a"))
    table.compact()
    assert "Exchange" not in explain_plan(table.read())
    table.upsert(2, batch("a"))
    assert table.superseded() == [str(tmp_path / "batches_0_0")]
    assert collect_sorted_rows(table.read()) == [("a", 3)]
