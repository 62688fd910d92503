"""Tests that a loaded mart's layout enables partition pruning and data skipping without changing report results."""

from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bordereau import read_extract, read_tables, to_epoch_millis
from bordereau.jobs.load import mart_load
from bordereau.operators.curves import with_hilbert_index
from bordereau.plans import billing, coverage, ledger, policies
from bordereau.sample_parameters import AS_OF, INVOICE_LOCATOR, PERIOD_END, PRODUCT
from bordereau.sources.layout import LEDGER_TABLE, POSTED_MONTH, SEGMENT_TABLES
from bordereau.sources.mart import Mart
from bordereau.sources.schemas import TABLE_SCHEMAS
from tests.support.book import make_transaction
from tests.support.compare import (
    create_df,
    collect_sorted_rows,
    sum_scan_metric,
    settings,
)
from tests.support.extracts import supplied

# Use small row groups to simulate a large table with many row groups.
SMALL_ROW_GROUPS = {
    "parquet.block.row.count.limit": "100",
    "parquet.bloom.filter.candidates.number": "10",
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Mart:
    mart_dir = str(tmp_path_factory.mktemp("loaded"))
    with settings(spark, SMALL_ROW_GROUPS):
        mart_load(read_extract(spark, supplied("sf0.01")), mart_dir)
    return read_tables(spark, mart_dir)


@pytest.fixture(autouse=True)
def fixed_plans(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def unfiltered_rows(mart: Mart, report) -> list[tuple]:
    """Return the report's rows with partition pruning and predicate pushdown disabled."""
    with settings(mart.spark, {"spark.sql.parquet.filterPushdown": "false"}):
        return collect_sorted_rows(
            report(Mart(mart.spark, mart.__getitem__, mart.source))
        )


@pytest.mark.parametrize(
    "report",
    [
        lambda mart: ledger.financial_transactions(mart, AS_OF, PERIOD_END),
        lambda mart: ledger.transaction_financial_impact(
            mart, PRODUCT, AS_OF, PERIOD_END
        ),
    ],
)
def test_period_filter_prunes_month_partitions(loaded, report):
    assert (
        sum_scan_metric(
            loaded[LEDGER_TABLE].select("id"), LEDGER_TABLE, "numPartitions"
        )
        > 24
    )
    assert sum_scan_metric(report(loaded), LEDGER_TABLE, "numPartitions") == 2
    assert collect_sorted_rows(report(loaded)) == unfiltered_rows(loaded, report) != []


def test_partition_pruning_handles_month_boundaries_and_extreme_timestamps(
    spark, book, tmp_path
):
    june = to_epoch_millis("2022-06-01", "UTC")
    timestamps = [-(2**63), -(10**15), 0, june - 1, june, june + 1, 10**15, 2**63 - 2]
    transactions = [
        make_transaction(txn_id, 1, posted_timestamp=ts)
        for txn_id, ts in enumerate([*timestamps, None])
    ]
    mart_load(book(financial_transaction=transactions), str(tmp_path))
    mart = read_tables(spark, str(tmp_path))
    assert (
        mart[LEDGER_TABLE].columns
        == mart.posted_lines(0, 1).columns
        == TABLE_SCHEMAS[LEDGER_TABLE].names
    )
    assert (
        mart[LEDGER_TABLE].count() == len(transactions)
        and (tmp_path / LEDGER_TABLE / f"{POSTED_MONTH}=2022-05").is_dir()
    )
    for txn_id, ts in enumerate(timestamps):
        assert collect_sorted_rows(mart.posted_lines(ts, ts + 1), "id") == [(txn_id,)]


def test_empty_ledger_is_readable_after_load(spark, book, tmp_path):
    mart_load(book(), str(tmp_path))
    assert ledger.financial_transactions(
        read_tables(spark, str(tmp_path)), AS_OF, PERIOD_END
    ).isEmpty()


@pytest.mark.parametrize(
    ("lookup", "table"),
    [
        (billing.invoice_premium_transactions, LEDGER_TABLE),
        (billing.invoice_premium_transactions, "invoice"),
        (billing.policy_invoice_transactions, LEDGER_TABLE),
        (policies.modification_counts, "policy_modification"),
    ],
)
def test_bloom_filters_skip_most_row_groups_in_point_lookups(
    spark, loaded, lookup, table
):
    invoiced_df = loaded.keyed("policy").join(loaded["invoice"], "policy_locator")
    typical_policy_locator = (
        invoiced_df.where("policy_locator > 'POL-8'")
        .agg(F.min("policy_locator"))
        .first()[0]
    )
    locator = (
        INVOICE_LOCATOR
        if lookup is billing.invoice_premium_transactions
        else typical_policy_locator
    )
    with settings(spark, {"parquet.filter.bloom.enabled": "false"}):
        rows_scanned_without_bloom = sum_scan_metric(lookup(loaded, locator), table)
    assert (
        0
        < sum_scan_metric(lookup(loaded, locator), table)
        < rows_scanned_without_bloom / 2
    )
    assert (
        collect_sorted_rows(lookup(loaded, locator))
        == unfiltered_rows(loaded, lambda mart: lookup(mart, locator))
        != []
    )


@pytest.mark.parametrize("day", ["2021-04-01", "2022-11-22", "2023-12-01"])
def test_point_in_time_coverage_skips_most_segment_row_groups(loaded, day):
    def build_report(mart: Mart):
        return coverage.cover_at(
            mart,
            PRODUCT,
            to_epoch_millis(day),
            "UTC",
            coverage.find_hot_segment_keys(mart),
        )

    for table in SEGMENT_TABLES:
        assert sum_scan_metric(build_report(loaded), table) < loaded[table].count() / 2
    assert (
        collect_sorted_rows(build_report(loaded))
        == unfiltered_rows(loaded, build_report)
        != []
    )


@pytest.mark.parametrize("corner", [(0, 0), (18_944, 19_200), (65_472, 4032)])
def test_consecutive_hilbert_indices_map_to_adjacent_points(spark, corner):
    points_df = create_df(
        spark,
        "x long, y long",
        list(product(*(range(start, start + 64) for start in corner))),
    )
    ordered_points = collect_sorted_rows(
        with_hilbert_index(points_df, "place", col("x"), col("y")), "place", "x", "y"
    )
    assert all(
        b[0] - a[0] == abs(b[1] - a[1]) + abs(b[2] - a[2]) == 1
        for a, b in pairwise(ordered_points)
    )


def test_hilbert_index_clamps_null_and_out_of_range_coordinates(spark):
    points_df = create_df(spark, "x long, y long", [(None, -5), (2**62, None)])
    assert collect_sorted_rows(
        with_hilbert_index(points_df, "place", col("x"), col("y")), "place"
    ) == [(0,), (2**32 - 1,)]
