"""Tests that a bucketed catalog snapshot produces the same reports as the extract with fewer shuffles."""

import re

import pytest
from pyspark.errors import AnalysisException

from bordereau import read_catalog, read_extract
from bordereau.equivalent_sql import load_sql_statements
from bordereau.jobs.catalog import publish_catalog
from bordereau.plans.commissions import payable_commissions
from bordereau.plans.coverage import all_policies, on_risk
from bordereau.plans.ledger import paid_financial_transactions
from bordereau.sample_parameters import AS_OF, PERIOD_END, PRODUCT
from tests.support.book import INVOICE, make_transaction
from tests.support.compare import (
    assert_matches_sql,
    max_task_row_share,
    explain_plan,
    collect_sorted_rows,
    settings,
)

SQL = load_sql_statements("bordereau.plans")


@pytest.fixture(scope="module")
def row_counts(spark, awkward_extract):
    return dict(
        collect_sorted_rows(
            publish_catalog(read_extract(spark, awkward_extract), "snapshot", buckets=8)
        )
    )


def test_publish_catalog_copies_all_tables_and_rows(spark, awkward_extract, row_counts):
    assert len(row_counts) == 19
    for table in ("sub_claim", "policy_characteristics_fields"):
        catalog_rows = collect_sorted_rows(read_catalog(spark, "snapshot")[table])
        assert catalog_rows == collect_sorted_rows(
            read_extract(spark, awkward_extract)[table]
        )
        assert len(catalog_rows) == row_counts[table]


def test_coverage_reports_do_not_shuffle_field_tables(
    spark, awkward_extract, row_counts, as_on_a_cluster
):
    snapshot = read_catalog(spark, "snapshot")
    extract = read_extract(spark, awkward_extract)
    bucketed_plan, unbucketed_plan = (
        explain_plan(on_risk(mart, PRODUCT, AS_OF)) for mart in (snapshot, extract)
    )
    assert bucketed_plan.count("Bucketed: true") == 3
    assert bucketed_plan.count("Exchange") == unbucketed_plan.count("Exchange") - 3
    assert_matches_sql(
        all_policies(snapshot, PRODUCT, AS_OF, PERIOD_END),
        SQL["all_policies"],
        awkward_extract,
    )


@pytest.mark.parametrize(
    ("report", "tables"), [(paid_financial_transactions, 3), (payable_commissions, 2)]
)
def test_ledger_invoice_join_needs_no_shuffle_or_runtime_filter(
    spark, awkward_extract, row_counts, as_on_a_cluster, report, tables
):
    with settings(spark, {"spark.sql.optimizer.runtime.bloomFilter.enabled": "false"}):
        result_df = report(read_catalog(spark, "snapshot"), AS_OF, PERIOD_END)
        plan_lines = explain_plan(result_df).splitlines()
    join_index = next(
        i
        for i, line in enumerate(plan_lines)
        if re.search(r"Join \[invoice_locator", line)
    )
    depths = [len(re.match(r"\W*", line)[0]) for line in plan_lines[join_index:]]
    join_subtree = "\n".join(
        plan_lines[
            join_index : join_index
            + next(i for i, depth in enumerate(depths) if i and depth <= depths[0])
        ]
    )
    assert (
        "financial_transaction" in join_subtree
        and join_subtree.count("Bucketed: true") == tables
        and "Exchange" not in join_subtree
    )
    assert_matches_sql(result_df, SQL[report.__name__], awkward_extract)


def test_bucketed_join_isolates_and_salts_hot_invoice_key(spark, book, as_on_a_cluster):
    locators = ["it's \\ hot", None, *(f"I{i}" for i in range(200))]
    transactions = [
        make_transaction(
            i, 1, invoice_locator=locators[i % 3 if i % 3 < 2 else 2 + i % 200]
        )
        for i in range(6000)
    ]
    invoices = [
        INVOICE | {"locator": locator, "id": i}
        for i, locator in enumerate(locators)
        if locator
    ]
    extract = book(financial_transaction=transactions, invoice=invoices)
    assert ("financial_transaction", 6000) in collect_sorted_rows(
        publish_catalog(extract, "skewed", buckets=8)
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        marts = read_catalog(spark, "skewed"), extract
        bucketed_df, unbucketed_df = (
            mart.invoiced_lines(mart.keyed("invoice", "status")) for mart in marts
        )
        assert (
            max_task_row_share(bucketed_df)
            < 0.15
            < 0.5
            <= max_task_row_share(unbucketed_df)
        )
        assert collect_sorted_rows(
            bucketed_df, *unbucketed_df.columns
        ) == collect_sorted_rows(unbucketed_df)


def test_publish_catalog_does_not_overwrite_existing_namespace(
    spark, empty_extract, row_counts
):
    with pytest.raises(AnalysisException, match="already exists"):
        publish_catalog(read_extract(spark, empty_extract), "snapshot", buckets=8)
    assert read_catalog(spark, "snapshot")["policy"].count() == row_counts["policy"] > 0
